"""Language identification by prediction by partial matching over bytes.

For every language, counts of the bytes that follow each context of up to three bytes form a
variable-order context tree. A byte seen after the longest context gets its share there. Others
escape to the shorter context, where the bytes that the longer one has seen are left out, so that
the 256 probabilities after any context add up to one. With the counts frozen after training, the
exact code length of a text is a sum over its bytes, and the language with the shortest code wins.

Every context and byte value of the training texts is kept. Frozen statistics also mean that equal
runs of four bytes cost the same, so each distinct run of a block of text is looked up only once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.words import utf8_values

ORDER = 3  # bytes of the longest context
START = b"\n" * ORDER  # context of a text's first byte
BLOCK_BYTES = 1 << 21
UNDETERMINED = "und"


def _runs(data: np.ndarray) -> np.ndarray:
    """Every byte after the first three, with the three before it, as one number."""
    wide = data.astype(np.uint32)
    return wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted numbers among sorted keys, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class ContextTree:
    """One language's frozen statistics, by length of context.

    seen and bits: runs of a context and a byte that followed it, and that byte's code length.
    contexts and escape: what any other byte costs there on top of its code length one step shorter.
    """

    seen: list[np.ndarray] = field(default_factory=list)
    bits: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    escape: list[np.ndarray] = field(default_factory=list)

    def code_lengths(self, runs: np.ndarray) -> np.ndarray:
        """Bits needed for the last byte of each run after the bytes before it."""
        lengths = np.full(len(runs), 8.0)
        for size, (seen, bits, contexts, escape) in enumerate(zip(self.seen, self.bits, self.contexts, self.escape), 1):
            run = runs & np.uint32(256**size - 1)
            context, known = _find(contexts, run >> 8)
            lengths += np.where(known, escape[context], 0)
            at, there = _find(seen, run)
            lengths = np.where(there, bits[at], lengths)
        return lengths

    def add_order(self, runs: np.ndarray) -> None:
        """Learn the next longer contexts from the runs of the training texts."""
        seen, counts = np.unique(runs & np.uint32(256 ** (len(self.seen) + 1) - 1), return_counts=True)
        contexts, first, distinct = np.unique(seen >> 8, return_index=True, return_counts=True)
        escapes = np.where(distinct < 256, distinct, 0)  # nothing is left to escape to after all 256
        total = np.add.reduceat(counts, first) + escapes
        left = 1 - np.add.reduceat(np.exp2(-self.code_lengths(seen)), first)
        weight = np.where(escapes > 0, escapes / total / np.maximum(left, 1e-300), 1)
        self.bits.append(np.log2(np.repeat(total, distinct) / counts))
        self.seen.append(seen)
        self.contexts.append(contexts)
        self.escape.append(-np.log2(weight))


@dataclass
class LanguageModel:
    """The context tree of every language."""

    trees: dict[str, ContextTree]

    def code_lengths(self, raws: list[bytes]) -> np.ndarray:
        """Bits needed for each text (row) under each language (column)."""
        out = np.zeros((len(raws), len(self.trees)))
        sizes = np.array([len(raw) for raw in raws], np.int64)
        starts = np.cumsum(sizes + ORDER) - sizes - ORDER
        data = np.frombuffer(b"".join(START + raw for raw in raws), np.uint8)
        for low in range(0, len(data) - ORDER, BLOCK_BYTES):
            distinct, place = np.unique(_runs(data[low : low + BLOCK_BYTES + ORDER]), return_inverse=True)
            here = np.flatnonzero((sizes > 0) & (starts < low + len(place)) & (starts + sizes > low))
            if not len(here):
                continue
            edges = np.stack((starts[here], starts[here] + sizes[here]), axis=1).ravel() - low
            edges = np.clip(edges, 0, len(place))
            for k, tree in enumerate(self.trees.values()):
                costs = np.append(tree.code_lengths(distinct)[place], 0)
                out[here, k] += np.add.reduceat(costs, edges)[::2]
        return out

    def predict(self, raws: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its share of the total likelihood."""
        if not self.trees:
            return [UNDETERMINED] * len(raws), np.zeros(len(raws))
        bits = self.code_lengths(raws)
        best = bits.argmin(axis=1)
        excess = bits - bits[np.arange(len(bits)), best][:, None]
        names = list(self.trees)
        return [names[i] for i in best], 1 / np.exp2(-np.minimum(excess, 1000)).sum(axis=1)


def fit_languages(raws: list[bytes], langs: list[str]) -> LanguageModel:
    """Learn the context tree of every language of ``langs``; one with only empty texts knows nothing
    and gives every byte eight bits."""
    trees = {}
    for lang in sorted(set(langs)):
        trees[lang] = ContextTree()
        texts = [_runs(np.frombuffer(START + raw, np.uint8)) for raw, x in zip(raws, langs) if x == lang and raw]
        if texts:
            runs = np.concatenate(texts)
            for _ in range(ORDER + 1):
                trees[lang].add_order(runs)
    return LanguageModel(trees)


def train_languages(documents: DataFrame, max_documents_per_language: int = 1000) -> LanguageModel:
    """Train on about ``max_documents_per_language`` whole documents of every language.

    ``documents`` has doc_id, text and lang; rows with a null in any of them are left out. The
    sample is drawn by a hash of doc_id, at the rate that each language's document count gives.
    """
    known = documents.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit_languages([], [])
    share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, max_documents_per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(draw < share[F.col("lang")]).select("text", "lang").limit(2 * max_documents_per_language * len(counts))
    table = sample.orderBy(F.xxhash64("text", "lang")).toArrow()
    return fit_languages(utf8_values(table["text"].combine_chunks()), table["lang"].to_pylist())


def language_prediction(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score (0 to 1); ``und`` with score 0 for null texts and texts
    without any letter."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(utf8_values(texts))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)
