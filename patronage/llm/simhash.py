"""Near-duplicate groups from 64-bit SimHash fingerprints, linked through anchor points.

A fingerprint takes the majority of each bit over the XXH64 hashes of a text's word shingles.
To find all pairs that differ in at most three bits without comparing everything, each half of a
fingerprint is placed near the codewords (anchors) of a Hamming code whose balls of radius one
cover all 32-bit values. Of two fingerprints that differ in three bits or fewer, one half differs
in at most one bit, so the anchor nearest to one of them lies within two bits of the other: every
fingerprint is looked up at its nearest anchors and stored at all anchors within two bits.

Equal fingerprints are merged before any join, so a text with very many copies is one entry, and
a fingerprint's links are bounded by geometry, not by the number of documents. Tables of
fingerprints grow with the documents, so joins shuffle them and never broadcast them.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from patronage.llm.components import connected_components
from patronage.llm.words import spaced_words, utf8_values
from patronage.session import materialize

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def simhash(raw: bytes, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned number; 0 for a text without words."""
    words = spaced_words(raw)
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)))) if total > 1 else iter([b" ".join(words)])
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        n = min(SHINGLES_AT_ONCE, total - at)
        hashes = np.fromiter(map(xxh64_intdigest, islice(shingles, n), repeat(HASH_SEED)), np.uint64, n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text's lower-cased word shingles as a signed 64-bit column."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(raw, shingle_words) for raw in utf8_values(texts)), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return fingerprint(text)


def _anchors(half: str, nearest_only: bool) -> Column:
    """Codewords near a 32-bit value: bits 1-31 form a Hamming word, bit 0 is free.

    The syndrome names the one bit to flip to reach the nearest codeword; the codewords at two
    flips are those whose two bit numbers XOR to the syndrome, or one flip and the free bit.
    """
    checks = [sum(1 << bit for bit in range(1, 32) if bit >> k & 1) for k in range(5)]
    syndrome = "(" + " + ".join(f"{1 << k} * (bit_count({half} & {mask}L) % 2)" for k, mask in enumerate(checks)) + ")"
    if nearest_only:
        return F.expr(f"array({half} ^ if({syndrome} = 0, 0L, shiftleft(1L, {syndrome})))")
    return F.expr(
        f"flatten(transform(array({syndrome}), s -> transform(concat("
        "array(if(s = 0, 0L, shiftleft(1L, s)), 1L ^ if(s = 0, 0L, shiftleft(1L, s))),"
        "transform(filter(sequence(1, 31), i -> s > 0 AND i < (i ^ s) AND i != s), i -> shiftleft(1L, i) | shiftleft(1L, i ^ s))"
        f"), flips -> {half} ^ flips)))"
    )


def _at_anchors(fingerprints: DataFrame, name: str, nearest_only: bool) -> DataFrame:
    """One row per half and anchor; the anchor's number also tells the half."""
    low, high = (_anchors(half, nearest_only) for half in ("(fingerprint & 4294967295L)", "shiftrightunsigned(fingerprint, 32)"))
    keys = F.concat(F.transform(low, lambda a: a * 2), F.transform(high, lambda a: a * 2 + 1))
    return fingerprints.select(F.col("fingerprint").alias(name), F.explode(keys).alias("anchor"))


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints that differ in 1..max_distance bits."""
    if not 0 <= max_distance <= 3:
        raise ValueError("anchors at half fingerprints cover distances of 0 to 3 bits")
    seekers = _at_anchors(fingerprints, "sought", True)
    stored = _at_anchors(fingerprints, "found", False)
    close = F.expr(f"sought != found AND bit_count(sought ^ found) <= {max_distance}")
    pairs = seekers.join(stored.hint("merge"), (seekers["anchor"] == stored["anchor"]) & close)
    return pairs.select(F.least("sought", "found").alias("a"), F.greatest("sought", "found").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (signed 64-bit) and component_id, the smallest doc_id of the
    group, one row per input row. Other input columns are not used or returned. A null text is
    empty; all texts without words share fingerprint 0. Rows with a null doc_id take part in
    links; a group of only such rows has a null component_id.
    """
    prints = materialize(documents.select("doc_id", simhash_fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = rooted.groupBy("component").agg(F.min("smallest").alias("component_id"))
    groups = rooted.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
