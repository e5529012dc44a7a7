"""Find benchmark passages in documents by winnowed fingerprints.

Texts are sequences of lower-cased words. From every stretch of ``span`` words, winnowing keeps
the word k-gram with the smallest hash. The choice depends on the stretch alone, so a stretch that
a document shares with a benchmark item has the same fingerprint in both, at the same place:
looking up fingerprints misses no shared stretch. Each hit is then extended word by word both ways
and counts if at least ``span`` words agree. Items shorter than ``span`` must occur whole.

The benchmark is read in blocks of bounded size that are sent to all tasks; documents are never
shuffled, whatever they share. Each further block adds to the hits of those before.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.words import plain_words, utf8_values, word_numbers

GRAM_WORDS = 5
WORDS_AT_ONCE = 1 << 19
HITS_TYPE = "n_words long, starts array<long>, stops array<long>, items array<string>"


def _grams(numbers: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` word numbers."""
    mixed = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    total = np.zeros(max(0, len(numbers) - size + 1), np.uint64)
    for i in range(size):
        total = total * np.uint64(0xBF58476D1CE4E5B9) + mixed[i : i + len(total)]
        total ^= total >> np.uint64(32)
    return total


def winnow(numbers: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the fingerprints of all stretches of ``span`` known words.

    Unknown words (-1) match nothing, so stretches that hold one are skipped.
    """
    size = min(GRAM_WORDS, span)
    known = np.concatenate(([0], np.cumsum(numbers >= 0)))
    at = np.flatnonzero(known[span:] - known[:-span] == span) if len(numbers) >= span else np.zeros(0, np.int64)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    grams = _grams(numbers, size)
    choices = np.stack([grams[at + i] for i in range(span - size + 1)])
    places = np.unique(at + choices.argmin(axis=0))
    return places, grams[places]


class BenchmarkIndex:
    """Words and fingerprints of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, bytes]], span: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.names, self.words = [], []
        self.tables: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for name, raw in items:
            words = plain_words(raw)
            if not words:
                continue
            numbers = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
            own_span = min(span, len(words))
            for place, gram in zip(*winnow(numbers, own_span)):
                self.tables[own_span][int(gram)].append((len(self.names), int(place)))
            self.names.append(name)
            self.words.append(numbers.tolist())
        self.sorted = {s: np.sort(np.fromiter(t, np.uint64, len(t))) for s, t in self.tables.items()}

    def find(self, numbers: np.ndarray) -> list[tuple[int, int, int]]:
        """All maximal shared runs as (start, stop, item) in a sequence of word numbers."""
        runs = []
        for span, grams in self.sorted.items():
            reached: dict[tuple[int, int], int] = {}
            places, hashes = winnow(numbers, span)
            slot = np.minimum(np.searchsorted(grams, hashes), len(grams) - 1)
            for place in places[grams[slot] == hashes].tolist() if len(places) else ():
                gram = int(hashes[np.searchsorted(places, place)])
                for item, own in self.tables[span][gram]:
                    shift = place - own
                    if reached.get((item, shift), -1) > place:
                        continue
                    words, start, stop = self.words[item], place, place
                    while start > max(0, shift) and numbers[start - 1] == words[start - 1 - shift]:
                        start -= 1
                    while stop < min(len(numbers), len(words) + shift) and numbers[stop] == words[stop - shift]:
                        stop += 1
                    reached[item, shift] = max(stop, place + 1)
                    if stop - start >= span:
                        runs.append((start, stop, item))
        return runs


def _merged(runs: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, stop in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def _scan(raws: list[bytes], earlier: list[dict | None], index: BenchmarkIndex) -> pa.Array:
    """Hits of each text joined with those of earlier blocks."""
    counts, starts, stops, items = [], [], [], []

    def flush(numbers: list[np.ndarray], first: int) -> None:
        ends = np.cumsum([len(n) for n in numbers])
        found = defaultdict(list)
        for start, stop, item in index.find(np.concatenate(numbers)):
            doc = int(np.searchsorted(ends, start, side="right"))
            base = int(ends[doc - 1]) if doc else 0
            found[doc].append((start - base, stop - base, index.names[item]))
        for doc, own in enumerate(numbers):
            before = earlier[first + doc] or {"starts": (), "stops": (), "items": ()}
            runs = _merged([*zip(before["starts"], before["stops"]), *(x[:2] for x in found.get(doc, ()))])
            counts.append(len(own) - 1)
            starts.append([x[0] for x in runs])
            stops.append([x[1] for x in runs])
            items.append(sorted({*before["items"], *(x[2] for x in found.get(doc, ()))}))

    waiting, size, first = [], 0, 0
    for i, raw in enumerate(raws):
        numbers = np.append(word_numbers(plain_words(raw), index.vocabulary), -1)
        waiting.append(numbers)
        size += len(numbers)
        if size >= WORDS_AT_ONCE or i == len(raws) - 1:
            flush(waiting, first)
            waiting, size, first = [], 0, i + 1
    places = pa.list_(pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(starts, places), pa.array(stops, places), pa.array(items, pa.list_(pa.string()))],
        names=["n_words", "starts", "stops", "items"],
    )


def benchmark_hits(text: Column, benchmark: DataFrame, span: int = 10, block_bytes: int = 16 << 20) -> Column:
    """Where a text holds words of benchmark items.

    ``benchmark`` has item_id and text. The result is a struct: n_words, the starts and stops
    (word numbers, stop excluded) of the merged hits in order, and the sorted item_ids that
    occur. Null texts, in documents or benchmark, have no words; a null item_id counts as ''.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    hits = F.lit(None).cast(f"struct<{HITS_TYPE.replace(' long', ':long').replace(' array', ':array')}>")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        rows = sorted(zip(part["item_id"].to_pylist(), utf8_values(part["text"].combine_chunks())))
        hits = _scanner(benchmark.sparkSession.sparkContext.broadcast(rows), span)(text, hits)
    return hits


def _scanner(items: Broadcast, span: int) -> Callable[[Column, Column], Column]:
    """A function of texts and the hits of earlier blocks that adds those of these items."""

    @F.arrow_udf(HITS_TYPE)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = BenchmarkIndex(items.value, span)
        for texts, earlier in batches:
            yield _scan(utf8_values(texts), earlier.to_pylist(), index)

    return scan
