"""Operators over whole tables: near duplicates, repeated passages, packing, addresses, the pipeline."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from patronage.llm.components import _star, connected_components
from patronage.llm.line_dedup import drop_repeated_passages
from patronage.llm import packing
from patronage.llm.packing import best_two_fit, pack_pieces, tokenize_pieces
from patronage.llm.simhash import linked_fingerprints, near_duplicate_groups
from patronage.llm.url_templates import judge_urls
from patronage.session import materialize

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_components_equal_a_plain_search(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(7, 7), (200, 3), (3, 200)]
    root = {x: x for e in edges for x in e if e[0] != e[1]}
    for _ in range(len(edges)):
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == root and len(got) == len(root)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_anchors_miss_no_link(spark):
    rng = random.Random(2)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        center = rng.getrandbits(64)
        prints |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(6)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    pairs = {(min(a, b), max(a, b)) for a in signed for b in signed if a != b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}
    got = linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert {(r.a, r.b) for r in got} == pairs and len(got) == len(pairs)


def test_near_duplicate_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " extra"), (7, None), (8, ""), (2, "alone here now"), (None, "no id"), (2, "alone here now")]
    got = near_duplicate_groups(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")).collect()
    groups = {r.doc_id: r.component_id for r in got}
    assert len(got) == len(rows) and groups == {5: 3, 3: 3, 9: 3, 7: 7, 8: 7, 2: 2, None: None}


def test_near_duplicate_joins_broadcast_no_table_that_grows(spark, tiny_dir):
    """Small tables as here would be broadcast if the joins let Spark choose."""
    numbers, docs = spark.range(20), spark.read.parquet(f"{tiny_dir}/documents.parquet")
    edges = numbers.select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    made = {"links": linked_fingerprints(numbers.withColumnRenamed("id", "fingerprint")), "larger": _star(edges, True),
            "smaller": _star(edges, False), "groups": near_duplicate_groups(docs)}
    for name, table in made.items():
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan, name


def test_repeated_passages_go_and_first_places_stay(spark):
    passage = "".join(f"Clause number {i} of the passage speaks about matter {i * 7}, " for i in range(8))
    rows = [(1, "An opening of its own. " + passage + "and an end."), (2, "Other words stand here. " + passage + "More of them follow."),
            (3, "Clause number 1 of the passage speaks about matter 7, and nothing else."), (4, None), (5, ""), (6, passage), (6, passage)]
    table = spark.createDataFrame([(*r, "en", "s", 0, [1]) for r in rows], DOCS + ", _lines array<int>")
    got = drop_repeated_passages(table)
    texts = {r.doc_id: r.text for r in got.collect()}
    assert got.columns == table.columns and got.count() == len(rows)
    assert {k: texts[k] for k in (1, 3, 4, 5)} == {k: dict(rows[:5])[k] for k in (1, 3, 4, 5)}
    assert "Clause number 4" not in texts[2] and texts[2].startswith("Other words") and texts[2].endswith("follow.")
    assert len(texts[6]) < len(passage) / 4


def test_repeated_passages_of_short_or_unmarked_lines_go(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(2, 9))) for _ in range(3000)]
    for end in (", ", "\n", "!! ", " "):
        own = [end.join(rng.choices(vocabulary, k=70)) + end for _ in range(4)]
        passage = end.join(rng.choices(vocabulary, k=60)) + end
        rows = [(1, own[0] + passage + own[1]), (2, own[2] + passage + own[3])]
        got = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got[1] == rows[0][1]
        assert got[2].startswith(own[2]) and got[2].endswith(own[3]) and len(got[2]) < len(own[2] + own[3]) + len(passage) / 3


def test_passage_around_a_common_line_goes(spark):
    common = "This line of some length stands in very many documents, "
    before, after = "Seven words stand ahead of that line, ", "and just as many words follow after it, "
    rows = [(1, common), (5, "One opening. " + before + common + after + "one end."), (9, "Another start. " + before + common + after + "other end.")]
    got = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: common, 5: rows[1][1], 9: "Another start. other end."}


def _repeated_by_search(texts, least_words=20):
    """For each document, the lines in runs of enough words that stand in the same order earlier, by comparing all places."""
    repeated = {}
    for own, lines in texts.items():
        repeated[own] = set()
        for other, others in texts.items():
            for shift in range(1 - len(others), len(lines)) if other < own else range(1, len(lines)) if other == own else ():
                run = []
                for i in range(len(lines) + 1):
                    if i < len(lines) and 0 <= i - shift < len(others) and lines[i] == others[i - shift]:
                        run.append(i)
                    else:
                        if sum(len(lines[j].split()) for j in run) >= least_words:
                            repeated[own].update(run)
                        run = []
    return repeated


@pytest.mark.parametrize("hot_sample", [0.01, 1.0])
def test_only_what_a_full_search_finds_is_cut(spark, hot_sample):
    rng = random.Random(12)
    pool = [" ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(1, 14))) + rng.choice([", ", ". ", "\n"]) for _ in range(400)]
    passages = [rng.sample(pool, rng.randrange(5, 12)) for _ in range(12)]
    texts = {}
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.3 else rng.choices(pool, k=rng.randrange(1, 5)) for _ in range(6)]
        texts[i] = [line for part in parts for line in part]
    got = drop_repeated_passages(spark.createDataFrame([(i, "".join(t)) for i, t in texts.items()], "doc_id long, text string"), hot_sample=hot_sample)
    expected, missed = _repeated_by_search(texts), 0
    for row in got.collect():
        lines, at = texts[row.doc_id], 0
        sure = "".join(line for i, line in enumerate(lines) if i not in expected[row.doc_id])
        for character in row.text:  # the text that no full search finds repeated must all be there, in order
            at += at < len(sure) and character == sure[at]
        assert at == len(sure)
        missed += len(row.text) - len(sure)
    assert missed < 0.03 * sum(len(lines[i]) for n, lines in texts.items() for i in expected[n])


def test_known_lines_in_a_new_order_stay(spark):
    lines = [f"Sentence number {i} has a few words of its own, {i * i} of them. " for i in range(400)]
    rows = [(i, "".join(lines[8 * i : 8 * i + 8])) for i in range(50)]
    mixed = [(100 + k, "".join(lines[8 * ((k + 7 * i) % 50) + i] for i in range(8))) for k in range(50)]
    got = {r.doc_id: r.text for r in drop_repeated_passages(spark.createDataFrame(rows + mixed, "doc_id long, text string")).collect()}
    assert got == dict(rows + mixed)


def test_best_two_fit_fills_sequences():
    rng = np.random.default_rng(3)
    lengths = np.minimum(512, rng.lognormal(4, 1, 3000).astype(int) + 1)
    bins, offsets = best_two_fit(lengths, 512)
    order = np.lexsort((offsets, bins))
    starts = np.concatenate(([0], np.cumsum(lengths[order])[:-1]))
    first = np.r_[True, np.diff(bins[order]) > 0]
    assert (offsets[order] == starts - np.maximum.accumulate(np.where(first, starts, 0))).all()
    assert np.bincount(bins, lengths).max() <= 512 and bins.max() + 1 <= 1.01 * lengths.sum() / 512 + 1


def test_pieces_hold_the_tokenizers_ids(spark, sf_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [None, "", "It's \u00c9T\u00c9, na\u00efve!! \u4e2d\u6587 \u0130x \u03a3\u03a3 a\u0301b 12.5\u2028x", "<|endoftext|>", "long " * 300, "\u0130, x\u0130. \u0130stanbul! \u0130"]
    rng = random.Random(4)
    odd += ["".join(rng.choices("\u0130\u00dfaZ\u0301 ,.!?\u01c5\ufb01", k=200)) for _ in range(5)]
    texts = odd + [r.text for r in spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).limit(60).collect()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    packed = pack_pieces(materialize(tokenize_pieces(docs, file, 256)), 256).collect()
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in own) == ids.tobytes() and all(r.start == 256 * r.piece for r in own)
        assert all(r.length == 256 for r in own[:-1]) and zlib.crc32(bytes(own[0].ids)) == zlib.crc32(ids[:256].tobytes())


def test_each_word_is_tokenized_once_whatever_marks_follow(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 5)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        plain = Tokenizer.from_str(definition := f.read())
    words = packing.WordwiseTokenizer(definition)
    tokenized, plain_ids = [], words._plain_ids
    monkeypatch.setattr(words, "_plain_ids", lambda word: tokenized.append(word) or plain_ids(word))
    for texts in (["stone&&& stone### Stone,", None], ["stone river\u20ac. \u20ac.", ""], ["r\u00edo$ stone_"]):
        ids = [np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert words.encode(pa.array(texts, pa.string())) == ids
    assert sorted(tokenized) == ["r\u00edo", "stone", "stone"]  # once for each way of writing it


def test_url_rules_and_templates(spark):
    rules = {"com/": "allow", "bad.com/x/": "block"}
    urls = [None, "no scheme", "http://A.Com/q?x#y", "https://www.bad.com/x/1", "http://bad.com/y", "ftp://notbad.org", "http://notcom/a://b"]
    urls += [f"http://bad.com/x/{i}" for i in range(200)] + [f"http://new.org/x/{i}" for i in range(20)] + ["http://new.org/y/1"]
    got = judge_urls(spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string"), rules)
    rows = {r.page_id: r for r in got.collect()}
    assert len(rows) == len(urls)
    assert [(rows[i].host, rows[i].path) for i in range(4)] == [("", ""), ("", ""), ("a.com", "/q"), ("www.bad.com", "/x/1")]
    assert [rows[i].rule for i in range(2, 7)] == ["com/", "bad.com/x/", "com/", None, None]
    assert rows[3].verdict == "block" and rows[4].verdict == "allow"
    assert {rows[i].verdict for i in range(207, 227)} == {"block"}  # the template is known to be bad elsewhere


def test_only_near_duplicates_leave_the_pipeline(spark, tiny_dir):
    copied = " ".join(f"word{i}" for i in range(300))
    rows = [(None, "a text of its own without an id"), (None, "quite another one, also without"), (4, "first text under a shared id"),
            (4, "second and different text there"), (None, copied), (9, copied), (8, copied), (8, copied)]
    docs = spark.createDataFrame([(*r, "en", "s", 0) for r in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tiny_dir)
    assert kept.columns == docs.columns
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()  # the kept rows grow with the documents
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((i or 0, t) for i, t in [*rows[:4], (8, copied)])


@pytest.mark.parametrize("empty", [True, False])
def test_pipeline_stages_accept_odd_and_empty_tables(spark, tiny_dir, tmp_path, empty):
    rows = [] if empty else [(1, "one two three", "en", "s", 13), (1, "one two three", "en", "s", 13), (None, None, None, None, None), (2, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, tiny_dir)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns, name
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert (docs.count() == 0) == empty
