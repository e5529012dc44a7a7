"""Toxicity scoring with a subsequence string kernel and a Nyström support vector machine.

Words are compared by the gap-weighted subsequence kernel: two words are alike as far as they
share letter triples in order, each triple discounted for the letters it skips. Characters that
are no letters are dropped and single spaced-out letters are joined, so ``id-iot``, ``idxiot`` and
``i d i o t`` stay close to the plain insult.

Training is weakly supervised: only documents carry labels, and a toxic document holds at least
one toxic word. Words that are over-represented in toxic documents start as positives; the
support vector machine is then refitted with the word that it finds worst in each toxic document.
The kernel against the landmarks is linear in the triples, so the fitted machine folds into one
weight per triple and scoring needs no comparison with landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.words import utf8_values

BREAK, DROP = 111, 112  # codes beside the letters 0-25 and the bytes 26-110 of other characters
CODES = 112
DECAY = 0.6  # discount for each letter that a triple spans beyond its own three
SPANS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))  # offsets of a triple's second and third letter
CHUNK_BYTES = 1 << 20
ROWS_AT_ONCE = 2000  # words that the fit handles together, so that it needs little memory

_CODE = np.full(256, DROP, np.int32)
_CODE[[9, 10, 11, 12, 13, 32]] = BREAK
_CODE[0x41:0x5B] = _CODE[0x61:0x7B] = np.arange(26)
_CODE[0x80:0xC0] = 26 + np.arange(64)  # letters of two bytes go by their second one
_CODE[0xE0:0xF5] = 90 + np.arange(21)


def _letters(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of the joined texts, where each word starts, and the text it belongs to.

    Every text ends with a break, so no word crosses texts; characters to drop are gone.
    """
    codes = _CODE[np.frombuffer(b"\n" + b"\n".join(raws) + b"\n", np.uint8)]
    ends = np.cumsum([len(r) + 1 for r in raws])
    kept = codes != DROP
    text_end = np.cumsum(kept)[ends] - 1
    codes = codes[kept]
    gap = codes == BREAK
    final = np.zeros(len(codes), bool)
    final[text_end] = True
    if len(codes) > 4:  # join spaced-out single letters
        loose = gap[2:-2] & gap[:-4] & gap[4:] & ~gap[1:-3] & ~gap[3:-1] & ~final[2:-2]
        keep = np.ones(len(codes), bool)
        keep[2:-2] = ~loose
        text_end = np.cumsum(keep)[text_end] - 1
        codes, gap = codes[keep], gap[keep]
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    return codes, starts, np.searchsorted(text_end, starts)


def _triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Per kind of triple: its number at each position, whether it lies in one word, its weight."""
    word = np.cumsum(codes == BREAK)
    inside = {b: word[b:] == word[:-b] for b in {b for _, b in SPANS}}
    first = codes * CODES * CODES
    second = codes * CODES
    for a, b in SPANS:
        n = len(codes) - b
        if n > 0:
            yield first[:n] + second[a : a + n] + codes[b:], inside[b], DECAY ** (b - 2)


@dataclass
class ToxicityModel:
    """Weights of letter triples, the machine's bias, and the slope and shift of its probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def word_margins(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes), np.float32)
        for number, inside, weight in _triples(codes):
            total[: len(number)] += self.weights[number] * inside * np.float32(weight)
        return np.add.reduceat(total, starts) + self.bias if len(starts) else np.zeros(0)

    def vocabulary_margins(self, words: list[bytes]) -> np.ndarray:
        """The margin of each of many words, given by their letter codes."""
        out = []
        for at in range(0, len(words), 20_000):
            part = words[at : at + 20_000]
            codes = np.frombuffer(b"".join(w + bytes([BREAK]) for w in part), np.uint8).astype(np.int32)
            out.append(self.word_margins(codes, np.cumsum([0, *[len(w) + 1 for w in part[:-1]]])))
        return np.concatenate(out)

    def margins(self, raws: list[bytes]) -> np.ndarray:
        """The margin of the worst word of each text; without words, that of an empty word."""
        out = np.full(len(raws), self.bias)
        for first, group in _chunks(raws):
            codes, starts, owner = _letters([part for _, part in group])
            if len(starts):
                texts = np.array([i for i, _ in group])
                np.maximum.at(out, texts[owner], self.word_margins(codes, starts))
        return out

    def scores(self, raws: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(raws) + self.shift, -30, 30)))


def _chunks(raws: list[bytes]) -> Iterator[tuple[int, list[tuple[int, bytes]]]]:
    """Groups of (text number, part of it) of bounded size; long texts are cut between words."""
    group, size = [], 0
    for i, raw in enumerate(raws):
        at = 0
        while at < len(raw) or not at:
            end = len(raw)
            if end - at > CHUNK_BYTES:
                space = raw.find(b" ", at + CHUNK_BYTES)
                end = space if space > 0 else end
            group.append((i, raw[at:end]))
            size += end - at
            at = end + 1
            if size >= CHUNK_BYTES:
                yield i, group
                group, size = [], 0
    if group:
        yield i, group


def _triples_of_words(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Per kind of triple: the words' numbers in order, their triples, and the weight."""
    codes = np.frombuffer(b"".join(w + bytes([BREAK]) for w in words), np.uint8).astype(np.int32)
    row = np.concatenate(([0], np.cumsum(codes == BREAK)[:-1]))
    for number, inside, weight in _triples(codes):
        yield row[: len(number)][inside], number[inside], weight


def _landmark_table(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The triples that occur in the landmarks, and their weight in each; a last row of zeros."""
    parts = list(_triples_of_words(words))
    used = np.unique(np.concatenate([number for _, number, _ in parts]))
    table = np.zeros((len(used) + 1, len(words)), np.float32)
    for rows, number, weight in parts:
        np.add.at(table, (np.searchsorted(used, number), rows), weight)
    return used, table


def _kernel_rows(words: list[bytes], used: np.ndarray, table: np.ndarray, project: np.ndarray) -> np.ndarray:
    """Each word's kernel with every landmark, projected, and a last column of ones for the bias."""
    slot = np.full(CODES**3, len(used), np.int32)
    slot[used] = np.arange(len(used))
    out = np.ones((len(words), project.shape[1] + 1))
    for at in range(0, len(words), ROWS_AT_ONCE):
        part = words[at : at + ROWS_AT_ONCE]
        kernel = np.zeros((len(part), table.shape[1]), np.float32)
        for rows, number, weight in _triples_of_words(part):
            if len(rows):
                cut = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
                kernel[rows[cut]] += weight * np.add.reduceat(table[slot[number]], cut, axis=0)
        out[at : at + len(part), :-1] = kernel @ project
    return out


def _with_insertions(word: bytes, rng: np.random.Generator) -> list[bytes]:
    """The word with a random letter put in, once for every place inside."""
    return [word[:at] + bytes([rng.integers(26)]) + word[at:] for at in range(1, len(word))]


def _fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """Squared-hinge support vector machine by Newton steps over the support vectors; ``x`` ends with ones."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = np.flatnonzero(y * (x @ w) < 1)
        square, target = ridge * np.eye(len(w)), np.zeros(len(w))
        for at in range(0, len(active), ROWS_AT_ONCE):
            part = active[at : at + ROWS_AT_ONCE]
            weighted = weight[part][:, None] * x[part]
            square += x[part].T @ weighted
            target += weighted.T @ y[part]
        step = np.linalg.solve(square, target)
        if np.allclose(step, w, atol=1e-6):
            break
        w = step
    return w


def _word_numbers(raw: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    """The words of a text as numbers, new words getting the next ones."""
    words = _letters([raw])[0].astype(np.uint8).tobytes().split(bytes([BREAK]))
    return np.array([numbers.setdefault(w, len(numbers)) for w in words if w], np.int32)


def _contexts(texts: list[np.ndarray], size: int) -> np.ndarray:
    """After how many different words each word stands, so that copied texts count once."""
    pairs = [np.concatenate(([0], t[:-1])).astype(np.int64) * size + t for t in texts if len(t)]
    return np.bincount(np.unique(np.concatenate(pairs)) % size if pairs else np.zeros(0, np.int64), minlength=size)


def fit_toxicity(raws: list[bytes], toxic: np.ndarray, landmarks: int = 384, negatives: int = 5000) -> ToxicityModel:
    """Fit the machine on labelled texts (``toxic``: 1 or 0 for each).

    With no toxic or no clean text the model gives every text the share of toxic ones.
    """
    toxic = np.asarray(toxic, bool)
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 0.01, 0.99))
    constant = ToxicityModel(np.zeros(CODES**3, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    numbers: dict[bytes, int] = {b"": 0}
    texts = [_word_numbers(raw, numbers) for raw in raws]
    names = list(numbers)
    bad, good = (_contexts([t for t, kind in zip(texts, toxic) if kind == k], len(names)) for k in (True, False))
    bags = [np.unique(t) for t in texts]
    excess = (bad / max(1, bad.sum())) / ((good + 1) / max(1, good.sum()))
    telling = (bad > 2) & (excess > 8) & (np.array([len(w) for w in names]) > 2)
    positive = {names[i]: int(bad[i]) for i in np.flatnonzero(telling)}
    if not positive or toxic.all():
        return constant
    rng = np.random.default_rng(0)
    common = np.flatnonzero((good > 0) & ~telling)
    clean = [names[i] for i in rng.permutation(common)[:negatives]]
    chosen = sorted(positive, key=lambda w: (-positive[w], w))[: landmarks // 2]
    chosen += clean[: landmarks - len(chosen)]
    used, triples = _landmark_table(chosen)
    values, vectors = np.linalg.eigh((triples.T @ triples).astype(np.float64))
    large = values > 1e-6 * values.max()
    project = vectors[:, large] / np.sqrt(values[large])
    for _ in range(2):
        gapped = [altered for w in sorted(positive) for altered in _with_insertions(w, rng)]
        words = [*positive, *gapped, *clean]  # all altered forms of a word together weigh 1
        y = np.where(np.arange(len(words)) < len(positive) + len(gapped), 1.0, -1.0)
        weight = np.concatenate([np.sqrt([*positive.values()]), 1 / np.array([len(w) - 2 for w in gapped]), np.ones(len(clean))])
        w = _fit_svm(_kernel_rows(words, used, triples, project), y, weight, 0.3)
        weights = np.zeros(CODES**3, np.float32)
        weights[used] = (triples @ (project @ w[:-1]))[:-1]
        model = ToxicityModel(weights, float(w[-1]))
        scores = model.vocabulary_margins(names)
        worst = {int(bag[scores[bag].argmax()]) for bag, kind in zip(bags, toxic) if kind and len(bag)}
        positive |= {names[i]: int(bad[i]) for i in worst if scores[i] > 0 and excess[i] > 8}
        hard = np.flatnonzero((scores > -0.5) & (good > 0))
        hard = hard[np.argsort(-scores[hard], kind="stable")][:negatives]
        clean = sorted({*clean, *(names[i] for i in hard)} - positive.keys())
    # Every toxic text counts half as it is and half with a letter put into each of its insults.
    scores = model.vocabulary_margins(names)
    for i, name in enumerate(names):
        if name in positive and len(name) > 1:
            scores[i] = rng.choice(model.vocabulary_margins(_with_insertions(name, rng)))
    altered = [scores[bag].max() if len(bag) else model.bias for bag, kind in zip(bags, toxic) if kind]
    margins, target = np.concatenate([model.margins(raws), altered]), np.concatenate([toxic, np.ones(len(altered))])
    share_of_text = np.concatenate([np.where(toxic, 0.5, 1.0), np.full(len(altered), 0.5)])
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hess = x.T @ ((share_of_text * p * (1 - p) + 1e-9)[:, None] * x) + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(hess, x.T @ (share_of_text * (target - p)) - 1e-3 * beta)
    model.slope, model.shift = float(max(beta[0], 0.0)), float(beta[1])
    return model


def train_toxicity(documents: DataFrame, labels: DataFrame, max_documents: int = 4000) -> ToxicityModel:
    """Train on at most ``max_documents`` labelled documents, chosen evenly by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are left out.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_documents)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    table = sample.orderBy(F.xxhash64("text"), "toxic").limit(max_documents).toArrow()
    return fit_toxicity(utf8_values(table["text"].combine_chunks()), table["toxic"].to_numpy())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a text is toxic; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(utf8_values(texts)))

    return score(text)
