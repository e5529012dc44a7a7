"""Find licence notices in documents with a suffix automaton over the notices' words.

The automaton holds every word sequence that occurs in any notice. A document is streamed through
it once, which gives at each word the longest stretch ending there that some notice contains
(matching statistics). Maximal stretches that stand close together are then chained, in the order of
the document and of the notice, into covered spans, so a notice is still found where words were
changed, added or left out, but not where its pieces are scattered over a document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.llm.licence_notices import NOTICES, PHRASES
from patronage.llm.words import plain_words, utf8_values, word_numbers

SCAN_TYPE = (
    "n_words long, phrase_starts array<long>, phrase_labels array<string>, notices array<string>, coverage array<double>, "
    "span_starts array<long>, span_stops array<long>"
)


class Span:
    """A part of a document in which stretches of one notice follow each other closely.

    best: by place in the notice, how many of its words up to there the best chain covers. whole and
    found: the same for the best span of the notice that is complete so far, and where that stands.
    """

    def __init__(self, size: int) -> None:
        self.size, self.stop, self.whole, self.found = size, None, 0, (0, 0)

    def add(self, start: int, stop: int, ends: list[int], max_gap: int) -> None:
        """Chain the document's words from start to stop, which end at any of some places in the notice."""
        if self.stop is None or start - self.stop > max_gap:
            self.start, self.best = start, [0] * (self.size + 1)
        self.stop = stop
        size = stop - start
        for end, covered in [(end, self.best[end - size] + size) for end in ends]:
            for place in range(end, self.size + 1):
                if self.best[place] >= covered:
                    break
                self.best[place] = covered
        if self.best[-1] > self.whole:
            self.whole, self.found = self.best[-1], (self.start, stop)


class NoticeAutomaton:
    """Generalised suffix automaton of the notices, with the places where each state occurs."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]) -> None:
        texts = [plain_words(t.encode()) for t in (*phrases.values(), *notices.values())]
        self.names = [*phrases, *notices]
        self.sizes = [len(t) for t in texts]
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = defaultdict(set)
        numbers = [[self.vocabulary[w] for w in t] for t in texts]
        for text, own in enumerate(numbers):
            last = 0
            for place, word in enumerate(own):
                last = self._extend(last, word)
                ends[last].add((text, place + 1))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state]
        self.ends: list[dict[int, list[int]]] = [{} for _ in self.link]
        for state in range(1, len(self.link)):
            for text, end in sorted(ends[state]):
                self.ends[state].setdefault(text, []).append(end)
        # The phrases that end wherever a state does, with their sizes.
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.link]
        whole = defaultdict(list)
        for phrase in range(len(phrases)):
            state = 0
            for word in numbers[phrase]:
                state = self.next[state][word]
            whole[state].append((phrase, self.sizes[phrase]))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.phrases[state] = self.phrases[self.link[state]] + whole[state]
        self.pairs = np.zeros((len(self.vocabulary) + 1,) * 2, bool)
        for own in numbers:
            self.pairs[own[:-1], own[1:]] = True

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._add(self.length[last] + 1, 0, {})
        at = last
        while new is not None and at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at == -1:
            return new
        target = self.next[at][word]
        if self.length[target] != self.length[at] + 1:
            clone = self._add(self.length[at] + 1, self.link[target], dict(self.next[target]))
            self.link[target] = clone
            while at != -1 and self.next[at].get(word) == target:
                self.next[at][word] = clone
                at = self.link[at]
            target = clone
        if new is None:
            return target
        self.link[new] = target
        return new

    def scan(self, words: list[bytes], least_match: int = 3, max_gap: int = 10) -> tuple[list[tuple[int, int]], dict[int, Span]]:
        """Phrase places as (start, phrase), and the best covered span of each notice it meets.

        Only stretches whose neighbouring words all occur together in a notice are walked; matches
        of fewer than ``least_match`` words don't count towards coverage. A span ends where more than
        ``max_gap`` words follow without a match of the same notice.
        """
        numbers = word_numbers(words, self.vocabulary)
        joined = np.flatnonzero(self.pairs[numbers[:-1], numbers[1:]])
        if not len(joined):
            return [], {}
        cut = np.flatnonzero(np.diff(joined) > 1) + 1
        found, spans = [], {}
        for run in np.split(joined, cut):
            state = size = 0
            first, stretch = int(run[0]), numbers[run[0] : run[-1] + 2].tolist()
            for i, word in enumerate([*stretch, -1]):
                before, matched = state, size
                while state and word not in self.next[state]:
                    state = self.link[state]
                    size = self.length[state]
                if word in self.next[state]:
                    state, size = self.next[state][word], size + 1
                if size <= matched and matched >= least_match:
                    for text, ends in self.ends[before].items():
                        if text not in spans:
                            spans[text] = Span(self.sizes[text])
                        spans[text].add(first + i - matched, first + i, ends, max_gap)
                found += [(first + i + 1 - n, phrase) for phrase, n in self.phrases[state] if n <= size]
        return found, spans


def licence_matches(text: Column, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> Column:
    """Licence wording in a text, as a struct.

    n_words; phrase_starts and phrase_labels: every place where a phrase's words stand together,
    in order; notices and coverage: the notices that share a stretch with the text, sorted, and
    the share of each that is covered by its best span; span_starts and span_stops: the words between
    which those stand. A null text is empty.
    """

    @F.arrow_udf(SCAN_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = NoticeAutomaton(phrases, notices)
        names = automaton.names
        for texts in batches:
            rows = []
            for raw in utf8_values(texts):
                words = plain_words(raw)
                found, spans = automaton.scan(words)
                found.sort()
                shares = sorted((names[k], s.whole / s.size, *s.found) for k, s in spans.items() if k >= len(phrases))
                places = [x[0] for x in found], [names[x[1]] for x in found]
                rows.append((len(words), *places, *(map(list, zip(*shares)) if shares else [[]] * 4)))
            longs = pa.list_(pa.int64())
            types = (pa.int64(), longs, pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.float64()), longs, longs)
            fields = ("n_words", "phrase_starts", "phrase_labels", "notices", "coverage", "span_starts", "span_stops")
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)], names=fields)

    return scan(text)
