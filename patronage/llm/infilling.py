"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two places between units (runs of ASCII letters, or any other single character)
into prefix, middle and suffix, and the middle is moved to the end behind markers. To find a cut
without walking the whole text, a Fenwick tree holds the units and characters of fixed blocks;
descending it names the block of the cut, and only that block is looked into. Python returns the
cut places alone; texts are put together by Spark's string functions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.words import utf8_values

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_BYTES = np.arange(256)
_IS_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
_BEGINS_CHARACTER = (_BYTES & 0xC0) != 0x80


class UnitBlocks:
    """Units and characters of a UTF-8 text, counted by blocks in a Fenwick tree."""

    def __init__(self, raw: bytes, block_bytes: int = BLOCK_BYTES):
        self.raw = np.frombuffer(raw, np.uint8)
        self.block_bytes = block_bytes
        self.blocks = -(-len(raw) // block_bytes)
        self.units = [0] * (self.blocks + 1)  # node i counts the i & -i blocks that end with block i
        self.characters = [0] * (self.blocks + 1)
        self.n_units = self.n_characters = 0
        for node in range(1, self.blocks + 1):
            unit_starts, character_starts = self._starts(node - 1)
            units, characters = np.count_nonzero(unit_starts), np.count_nonzero(character_starts)
            self.n_units += units
            self.n_characters += characters
            self.units[node] += units
            self.characters[node] += characters
            parent = node + (node & -node)
            if parent <= self.blocks:
                self.units[parent] += self.units[node]
                self.characters[parent] += self.characters[node]

    def _starts(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Which bytes of a block begin a unit, and which begin a character."""
        at = block * self.block_bytes
        own = self.raw[at : at + self.block_bytes]
        letters, characters = _IS_LETTER[own], _BEGINS_CHARACTER[own]
        units = characters.copy()
        units[1:] &= ~(letters[1:] & letters[:-1])
        if at and letters[0] and _IS_LETTER[self.raw[at - 1]]:
            units[0] = False
        return units, characters

    def characters_before(self, unit: int) -> int:
        """How many characters stand before a unit, counted from 0; all of them for the number of units."""
        block = before = 0
        step = 1 << self.blocks.bit_length() >> 1
        while step:
            node = block + step
            if node <= self.blocks and self.units[node] <= unit:
                block = node
                unit -= self.units[node]
                before += self.characters[node]
            step >>= 1
        if block == self.blocks:
            return before
        units, characters = self._starts(block)
        return before + int(np.count_nonzero(characters[: np.flatnonzero(units)[unit]]))


def cut_places(text: Column, draw1: Column, draw2: Column) -> Column:
    """Struct of n (units of the text) and the characters before its first and second cut.

    The cuts stand after ``draw1 % (n + 1)`` and ``draw2 % (n + 1)`` units, the smaller first.
    """

    @F.arrow_udf("struct<n: bigint, first: bigint, second: bigint>")
    def places(texts: pa.Array, draws1: pa.Array, draws2: pa.Array) -> pa.Array:
        found = np.empty((3, len(texts)), np.int64)
        for row, (raw, *draws) in enumerate(zip(utf8_values(texts), draws1.to_pylist(), draws2.to_pylist())):
            blocks = UnitBlocks(raw)
            cuts = sorted(draw % (blocks.n_units + 1) for draw in draws)
            found[:, row] = blocks.n_units, *map(blocks.characters_before, cuts)
        return pa.StructArray.from_arrays([pa.array(values) for values in found], ["n", "first", "second"])

    return places(text, draw1, draw2)


def fill_in_middle(documents: DataFrame, seed: int = 1, rearranged_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange the texts of documents: doc_id, n (units), form, prefix_chars, middle_chars, output.

    Form ``psm`` puts prefix, suffix, middle in this order, ``spm`` the suffix first, each behind its
    marker. Form ``plain`` leaves a text as it is: so it is for texts that are empty or hold a marker
    themselves, and for the share that isn't to be rearranged; it has null prefix_chars and
    middle_chars. All draws come from a hash of the seed and doc_id, so they are the same in any run
    and on any partitioning; rows with the same id have the same draws, and a null id counts as an
    empty one. A null text is empty. Other columns are neither used nor returned.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    text = F.coalesce("text", F.lit(""))

    def draw(number: int) -> Column:
        return F.conv(F.substring("digest", 8 * number - 7, 8), 16, 10).cast("long")

    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (draw(3) % 100 >= rearranged_percent)
    form = F.when(plain, "plain").when(draw(4) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = (
        documents.select("doc_id", text.alias("text"), digest.alias("digest"))
        .select("doc_id", "text", form.alias("form"), cut_places(F.col("text"), draw(1), draw(2)).alias("cut"))
        .select("doc_id", "text", "form", "cut.*")
    )
    first, second = F.col("first").cast("int"), F.col("second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    whole = F.col("form") == "plain"
    return cut.select(
        "doc_id",
        "n",
        "form",
        F.when(~whole, F.col("first")).alias("prefix_chars"),
        F.when(~whole, F.col("second") - F.col("first")).alias("middle_chars"),
        F.when(whole, F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle)).alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text from which a rearranged one was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # a text with markers of its own is left plain

    def joined(*order: int) -> Column:
        return F.concat(*(F.get(parts, F.lit(part)) for part in order))

    return F.when(form == "plain", output).when(form == "psm", joined(1, 3, 2)).otherwise(joined(2, 3, 1))
