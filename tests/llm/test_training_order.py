"""Filter interactions, fill-in-the-middle and sharding against plain computations on small tables."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from patronage.llm import jobs
from patronage.llm.filter_audit import audit_filters
from patronage.llm.infilling import UnitBlocks, fill_in_middle, restored_text
from patronage.llm.sharding import interleaved_shards, write_shards

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " ", "a", "abc def", "été naïve \U0001f600!\n", "holds <P> itself", "<S", "M> ends", "x" * 9000, "ab, " * 4000, "中" * 5000]


def _tables(spark, folder, rows, labels=()):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_blocks_find_every_unit():
    rng = random.Random(1)
    for block_bytes in (1, 2, 3, 7, 64):
        text = "".join(rng.choice(["a", "Z", "word", " ", "é", "\U0001f600", "\n", "1"]) for _ in range(90))
        starts = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)] + [len(text)]
        blocks = UnitBlocks(text.encode(), block_bytes)
        assert [blocks.characters_before(k) for k in range(blocks.n_units + 1)] == starts


def test_rearranged_texts_equal_a_plain_computation(spark, tmp_path):
    texts = ODD_TEXTS * 8
    got = jobs.infilling_examples(spark, _tables(spark, tmp_path, [(i, t, "en", "s", 1) for i, t in enumerate(texts)])).collect()
    assert len(got) == len(texts) and {r.form for r in got} == {"plain", "psm", "spm"}
    for row in got:
        text = texts[row.doc_id] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if text == "" or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (len(units), *expected[:3])
        assert row.output_sha256 == hashlib.sha256(expected[3].encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_rearranging_takes_odd_rows(spark):
    table = spark.createDataFrame([(None, "no id at all"), (3, "twice"), (3, "twice")], "doc_id long, text string").withColumn("form", F.lit("x"))
    got = fill_in_middle(table, rearranged_percent=100)
    texts = got.select("doc_id", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(tuple, texts), key=str) == [(3, "twice"), (3, "twice"), (None, "no id at all")]
    assert got.where("doc_id = 3").distinct().count() == 1
    assert fill_in_middle(table.limit(0)).count() == 0


def _brute_force_audit(rows, labels):
    fails, seen = {}, {}
    for doc_id, text, *_ in sorted(rows):
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0d]+", text) if w]
        checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        fails[doc_id] = {name for name, failed in checks.items() if failed}
        seen.setdefault(text, doc_id)
    flags = {doc_id: (quality == 1, toxic == 1) for doc_id, quality, toxic in labels}
    parts = defaultdict(list)
    for doc_id, _, _, source, _ in rows:
        parts[source or ""].append(doc_id)
    result, shapley = {}, Counter()
    for part, ids in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                redundant = sum(name in fails[i] for i in ids if i not in left)
                left -= gone
                shapley[part, name] += len(gone)
                lost = [sum(flags.get(i, (False, False))[k] for i in gone) for k in (0, 1)]
                result[part, order, step] = [len(left), len(gone), redundant, sum(fails[i] == {name} for i in ids), *lost]
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in result.items()}


def test_filter_interactions_equal_applying_every_order(spark, tmp_path):
    rng = random.Random(3)
    words = ["alpha", "Beta", "GAMMA", "delta", "price$", "eps", "zeta", "eta|", "theta"] + [f"w{i}" for i in range(80)]
    texts = [" ".join(rng.choices(words[: rng.choice((6, 89))], k=rng.randrange(1, 120))) for _ in range(40)]
    rows = [(i, rng.choice([*texts, None, "", " \t"]), "en", rng.choice(["web", "books", None, ""]), 1) for i in range(150)]
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 150, 2)]
    got = jobs.filter_interactions(spark, _tables(spark, tmp_path, rows, labels)).collect()
    expected = _brute_force_audit(rows, labels)
    assert len(got) == 3 * 120 * 5 and {tuple(r[:3]): tuple(r[3:]) for r in got} == expected


def test_audit_of_odd_input(spark):
    rows = spark.createDataFrame([(None, True, None), ("x", None, 2), ("x", True, 3)], "part string, a boolean, removed long")
    got = audit_filters(rows, F.col("part"), {"a": F.col("a")}, {"weight": F.col("removed")}).collect()
    assert {r.part: tuple(r[3:]) for r in got} == {None: (0, 1, 0, 1, 1, 0), "x": (1, 1, 0, 1, 1, 3)}
    assert audit_filters(rows.limit(0), F.col("part"), {"a": F.col("a")}, {}).count() == 0
    with pytest.raises(ValueError):
        audit_filters(rows, F.col("part"), dict.fromkeys("abcdefg", F.col("a")), {})


def test_shards_have_the_mixture_of_the_whole(spark):
    sources = ["big"] * 3000 + ["mid"] * 777 + [None] * 200 + [f"host{i}" for i in range(900)] + ["big"] * 13
    table = spark.createDataFrame([(i, s, 1.5) for i, s in enumerate(sources)], "doc_id long, source string, `row` double")
    got = interleaved_shards(table, 7).select("row.*", "shard", "slot").collect()
    assert sorted(r.doc_id for r in got) == list(range(len(sources)))
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r)
    sizes = {len(rows) for rows in by_shard.values()}
    assert sorted(by_shard) == list(range(7)) and max(sizes) - min(sizes) <= 1
    for rows in by_shard.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        mixture = Counter(r.source for r in rows)
        for source in ("big", "mid", None):
            assert abs(mixture[source] - sources.count(source) / 7) < 20  # single rows shift the cuts by chance
        assert abs(sum(n for source, n in mixture.items() if source and source.startswith("host")) - 900 / 7) < 45
    again = interleaved_shards(table.repartition(5), 7).select("row.doc_id", "shard", "slot")
    assert sorted(map(tuple, again.collect())) == sorted((r.doc_id, r.shard, r.slot) for r in got)


def test_shards_of_odd_tables(spark, tmp_path):
    rows = [(None, None, None, None, None), (1, "a", "en", "s", 1), (1, "a", "en", "s", 1), (2, "é", "en", "s", 1)]
    got = jobs.mixed_shards(spark, _tables(spark, tmp_path, rows)).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in got) == [(0, 16, 0), *[(1, 17, zlib.crc32(b"a"))] * 2, (2, 18, zlib.crc32("é".encode()))]
    assert len({r.shard for r in got}) == 4 and {r.slot for r in got} == {0} and {r.law for r in got} == {"rows"}
    assert interleaved_shards(spark.createDataFrame([], DOCS), 3).count() == 0


def test_written_shards_hold_all_rows_in_order(spark, tmp_path):
    table = spark.createDataFrame([(i, f"text {i}", "ab"[i % 2], i) for i in range(500)], "doc_id long, text string, source string, slot int")
    write_shards(table, str(tmp_path / "out"), 4)
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.select("doc_id", "text").distinct().count() == 500
    for shard in range(4):
        slots = [r.slot for r in spark.read.parquet(str(tmp_path / "out" / f"shard={shard}")).collect()]
        assert sorted(slots) == list(range(125))
