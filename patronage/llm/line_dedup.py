"""Delete passages that repeat earlier ones, by winnowing over line hashes.

Texts rarely break a shared passage into the same lines, so lines here also end after full stops and
commas, and stretches that are long without either after words with certain last letters. Each pair
of neighbouring lines has a hash. From every window of neighbouring pairs, winnowing keeps the pair
with the smallest hash as a fingerprint; the choice depends on the text around it alone, so a
repeated run of lines has the same fingerprints everywhere.

Every fingerprint is matched with the first place in the corpus that has it, and the match is
extended both ways by comparing the lines around. Matches that overlap and lie equally far from
their first places in one text join into a run: lines that stand elsewhere in another order, or in
several texts, form none. Runs of enough words are deleted, the first place stays. Everything is
built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.session import materialize

CUT = "\x01"  # put after each line end, then split by: much cheaper than a pattern
LINE_ENDS = (". ", ", ", "\n")
LONG_BYTES = 250  # stretches above this are cut between words
WORD_ENDS = r"(?<=[dhlptxDHLPTX048[^\x00-\x7F]][!?;:.]{0,3}\s)"
MOST_HOT = 1000  # fingerprints that are handled apart because very many texts have them
HOT_PARTS = 1000  # groups that the places of each of these are dealt into
LOW_HALF = 0xFFFFFFFF


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _lines(text: Column) -> Column:
    """The lines of a text, each with its end."""
    lines = F.split(reduce(lambda t, end: F.replace(t, F.lit(end), F.lit(end + CUT)), LINE_ENDS, text), CUT, -1)

    def cut(found: Column) -> Column:
        is_long = lambda line: F.octet_length(line) > LONG_BYTES
        parts = F.flatten(F.transform(found, lambda line: F.when(is_long(line), F.split(line, WORD_ENDS, -1)).otherwise(F.array(line))))
        return F.when(F.exists(found, is_long), parts).otherwise(found)

    return _let(lines, cut)


def _fingerprints(text: Column) -> Column:
    """The chosen line pairs of a text: sign (hash), line (number of the first), and the hashes of the
    two lines before and of the two after, each side in one number with the nearer line in its low half.

    A pair is chosen if it is the smallest of any three neighbouring ones; the last line is paired
    with the end of the text.
    """
    largest = F.lit((1 << 63) - 1)

    def near(hashes: Column, nearer: Column, farther: Column) -> Column:
        low = F.coalesce(F.get(hashes, nearer), F.lit(0)).bitwiseAND(LOW_HALF)
        return F.shiftleft(F.coalesce(F.get(hashes, farther), F.lit(0)), 32).bitwiseOR(low)

    def chosen(hashes: Column, signs: Column) -> Column:
        def is_minimum(sign: Column, i: Column) -> Column:
            before2, before1, after1, after2 = (F.coalesce(F.get(signs, i + d), largest) for d in (-2, -1, 1, 2))
            return sign <= F.greatest(F.least(before2, before1), F.least(before1, after1), F.least(after1, after2))

        places = F.array_compact(F.transform(signs, lambda sign, i: F.when(is_minimum(sign, i), i)))
        return F.transform(
            places,
            lambda i: F.struct(
                F.get(signs, i).alias("sign"), i.alias("line"), near(hashes, i - 1, i - 2).alias("before"), near(hashes, i + 2, i + 3).alias("after")
            ),
        )

    def paired(hashes: Column) -> Column:
        return _let(F.transform(hashes, lambda own, i: F.xxhash64(own, F.get(hashes, i + 1))), lambda signs: chosen(hashes, signs))

    return _let(F.transform(_lines(text), lambda line: F.xxhash64(line)), paired)


def _with_first_places(prints: DataFrame, hot_sample: float) -> DataFrame:
    """Add ``first``, the first place that has the fingerprint and what stands around it.

    Fingerprints that very many texts have, found in a sample, would each land in one task. Their
    places are dealt into groups by document and matched with the first place of the group, and those
    first places with the first of all.
    """
    place = F.struct("doc_id", "mark", "line", "before", "after")
    sampled = prints.sample(hot_sample, seed=1).groupBy("sign").count().where("count >= 10")
    hot = F.col("sign").isin([row["sign"] for row in sampled.orderBy(F.desc("count"), "sign").limit(MOST_HOT).collect()])

    def first(*group: str) -> Column:
        return F.first(place).over(Window.partitionBy(*group).orderBy("doc_id", "mark", "line").rowsBetween(Window.unboundedPreceding, 0))

    common = prints.where(hot).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(HOT_PARTS)))
    heads = common.groupBy("sign", "part").agg(F.min(place).alias("head")).select("sign", "head.*")
    matched = [prints.where(~hot).withColumn("first", first("sign")), common.withColumn("first", first("sign", "part")).drop("part"), heads.withColumn("first", first("sign"))]
    return reduce(DataFrame.unionByName, matched)


def repeated_runs(documents: DataFrame, hot_sample: float = 0.01) -> DataFrame:
    """Runs of lines that repeat an earlier place: doc_id, mark (hash of the text) and runs, an array
    of structs with the first line and the one after the last."""
    prints = materialize(
        documents.where("text IS NOT NULL")
        .select("doc_id", F.hash("text").alias("mark"), F.explode(_fingerprints(F.col("text"))).alias("f"))
        .select("doc_id", "mark", "f.*")
    )
    matched = _with_first_places(prints, hot_sample).where("struct(doc_id, mark, line) > struct(first.doc_id, first.mark, first.line)")

    def agreeing(side: str) -> Column:
        """How many lines on a side are the same as at the first place; a missing line is 0."""
        own, other = F.col(side), F.col(f"first.{side}")
        nearer = (own.bitwiseAND(LOW_HALF) != 0) & (own.bitwiseXOR(other).bitwiseAND(LOW_HALF) == 0)
        return F.when(nearer & (own == other) & (F.shiftrightunsigned(own, 32) != 0), 2).when(nearer, 1).otherwise(0)

    diagonal = ["doc_id", "mark", "first_doc", "first_mark", "shift"]
    matches = matched.select(
        "doc_id",
        "mark",
        F.col("first.doc_id").alias("first_doc"),
        F.col("first.mark").alias("first_mark"),
        (F.col("line") - F.col("first.line")).alias("shift"),
        (F.col("line") - agreeing("before")).alias("start"),
        (F.col("line") + 2 + agreeing("after")).alias("stop"),
    )
    in_order = Window.partitionBy(*diagonal).orderBy("start", "stop")
    apart = F.col("start") > F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = matches.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("run", F.sum("apart").over(in_order))
    runs = numbered.groupBy(*diagonal, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return runs.groupBy("doc_id", "mark").agg(F.collect_set(F.struct("start", "stop")).alias("runs"))


def _without(text: Column, runs: Column, least_words: int) -> Column:
    """The text without the lines of those runs that have enough words."""

    def kept(lines: Column) -> Column:
        def long_enough(run: Column) -> Column:
            words = F.split(F.array_join(F.slice(lines, run["start"] + 1, run["stop"] - run["start"]), ""), r"\s+")
            return F.size(F.array_remove(words, "")) >= least_words

        gone = F.flatten(F.transform(F.filter(runs, long_enough), lambda run: F.sequence(run["start"], run["stop"] - 1)))
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "")

    return _let(_lines(text), kept)


def drop_repeated_passages(documents: DataFrame, least_run_words: int = 20, hot_sample: float = 0.01) -> DataFrame:
    """The documents, each without the runs of at least ``least_run_words`` words that repeat.

    A passage stays where it stands first, by doc_id and then by place in the text. All rows and
    columns are kept; a document that only repeats others is left with an empty text. Rows equal
    in doc_id and text count as one document and come out alike. Null texts stay null; a null
    doc_id comes before all others. Texts that are cut lose any control characters U+0001.
    ``hot_sample`` is the share of fingerprints looked at to find very common ones.
    """
    rows = documents.select(F.struct(*documents.columns).alias("row"))  # keeps any column names apart
    same = F.expr("row.doc_id <=> doc_id AND hash(row.text) = mark")
    text = F.col("row.text")
    cut = F.when(F.col("runs").isNull(), text).otherwise(_without(text, F.col("runs"), least_run_words))
    columns = [(cut if name == "text" else F.col("row").getField(name)).alias(name) for name in documents.columns]
    return rows.join(repeated_runs(documents, hot_sample), same, "left").select(*columns)
