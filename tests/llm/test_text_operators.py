"""Scoring, scanning and rewriting of texts, against brute force, round trips and held-out rows."""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm.decontamination import benchmark_hits
from patronage.llm.language_id import fit_languages, language_prediction, train_languages
from patronage.llm import jobs
from patronage.llm.licence_notices import NOTICES, PHRASES
from patronage.llm.licence_scan import NoticeAutomaton, licence_matches
from patronage.llm.pseudonyms import pseudonymized, with_secret
from patronage.llm.syncmers import anchor_fingerprint, fingerprint_text, likeness, syncmer_anchors
from patronage.llm.toxicity import _fit_svm, fit_toxicity, toxicity_score, train_toxicity
from patronage.llm.words import plain_words

ODD_TEXTS = [None, "", " \n\t", "a", "\u00e9\u00df \u4e2d\u6587", "%%% ... 123", "word " * 30_000]


def _sentences(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randrange(5, 30))) + "." for _ in range(n)]


# Invented insults and sentences, made up for the test.
CALM = ["river", "stone", "garden", "window", "paper", "slowly", "walks", "under", "bright", "table", "music", "letter"]
INSULTS = ["blorghead", "snivelwit"]


def _toxic_corpus(n, seed):
    rng = random.Random(seed)
    texts = _sentences(CALM, n, seed)
    labels = [int(rng.random() < 0.4) for _ in texts]
    return [t.replace(" ", f" {rng.choice(INSULTS)} ", 1) if y else t for t, y in zip(texts, labels)], np.array(labels)


def test_fitting_the_toxicity_machine_copies_no_whole_table():
    rng = np.random.default_rng(1)
    x = np.hstack([rng.normal(size=(60_000, 40)), np.ones((60_000, 1))])
    y = np.where(x[:, 0] + rng.normal(size=len(x)) > 0, 1.0, -1.0)
    tracemalloc.start()
    w = _fit_svm(x, y, np.ones(len(x)), 0.3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < x.nbytes / 2 and np.mean((x @ w > 0) == (y > 0)) > 0.7


def test_toxicity_finds_held_out_and_altered_insults(spark):
    texts, labels = _toxic_corpus(400, 1)
    model = fit_toxicity([t.encode() for t in texts], labels)
    unseen, truth = _toxic_corpus(200, 2)
    scores = model.scores([t.encode() for t in unseen])
    assert ((scores >= 0.5) == truth).mean() > 0.97
    variants = [b"a blorg-head walks", b"b l o r g h e a d", b"BLORGHEAD"]
    assert min(model.scores(variants)) > 10 * model.scores([b"bright garden"])[0]
    got = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select(toxicity_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in got)


def test_toxicity_finds_insults_with_any_letter_put_in_and_in_other_scripts():
    # Invented insults and sentences, made up for the test.
    texts, labels = _toxic_corpus(400, 1)
    latin = "abcdefghijklmnopqrstuvwxyz"
    cyrillic = str.maketrans(latin, "\u0430\u0431\u0446\u0434\u0435\u0444\u0433\u0445\u0438\u0439\u043a\u043b\u043c\u043d\u043e\u043f\u044f\u0440\u0441\u0442\u0443\u0432\u0448\u0447\u044b\u0437")
    for table in ({}, cyrillic):
        model = fit_toxicity([t.translate(table).encode() for t in texts], labels)
        altered = [f"river {w[:at]}{c}{w[at:]} walks".translate(table).encode() for w in INSULTS for at in range(1, len(w)) for c in "aqxz"]
        clean = [t.translate(table).encode() for t in _sentences(CALM, 100, 4)]
        assert (model.scores(altered) >= 0.5).mean() > 0.95 and (model.scores(clean) < 0.5).mean() > 0.97


def test_toxicity_trains_without_any_usable_label(spark):
    docs = spark.createDataFrame([(1, "text", "x"), (None, None, "y")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert 0 <= train_toxicity(docs, labels).scores([b"", b"text"]).max() < 0.5


def test_language_model_is_exact_and_separates_languages(spark):
    words = {"aa": ["kala", "malo", "sika"], "bb": ["thorn", "strek", "blund"]}
    texts = [(lang, t) for lang in words for t in _sentences(words[lang], 60, 3)]
    model = fit_languages([t.encode() for _, t in texts], [lang for lang, _ in texts])
    raws = [b"kala malo sika. ", b"thorn strek", b"x", b"malo " * 5000]
    together = model.code_lengths(raws)
    assert np.allclose(together, np.vstack([model.code_lengths([r]) for r in raws]))
    assert [list(model.trees)[i] for i in together.argmin(axis=1)][:2] == ["aa", "bb"]
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select(language_prediction(F.col("text"), model)["lang_pred"].alias("p"))
    assert [r.p for r in rows.collect()][:3] == ["und"] * 3
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert train_languages(empty).predict([b"text"])[0] == ["und"]


def _chance(followers, context, byte):
    """Probability of a byte after a context, straight from the definition."""
    if context is None:
        return 1 / 256
    shorter = context[1:] if context else None
    seen = followers.get(context)
    if not seen:
        return _chance(followers, shorter, byte)
    total = sum(seen.values()) + (len(seen) if len(seen) < 256 else 0)
    if byte in seen:
        return seen[byte] / total
    return len(seen) / total * _chance(followers, shorter, byte) / (1 - sum(_chance(followers, shorter, b) for b in seen))


def test_code_lengths_of_many_scripts_equal_a_plain_computation():
    # Made-up words in thirty alphabets of 20 letters each; every other language also has all byte values.
    rng = random.Random(5)
    texts = []
    for k in range(30):
        letters = [chr(0x61 + i) if k == 0 else chr(0x250 + 97 * k + i) for i in range(20)]
        words = ["".join(rng.choices(letters, k=4)) for _ in range(12)]
        texts += [(f"l{k:02}", t.encode() + bytes(range(256)) * (k % 2)) for t in _sentences(words, 8, k)]
    model = fit_languages([t for _, t in texts], [lang for lang, _ in texts])
    for lang in ("l00", "l07", "l12"):
        followers = {}
        for raw in (b"\n\n\n" + t for x, t in texts if x == lang):
            for at in range(3, len(raw)):
                for size in range(4):
                    seen = followers.setdefault(raw[at - size : at], {})
                    seen[raw[at]] = seen.get(raw[at], 0) + 1
        probe = texts[rng.randrange(len(texts))][1][:40] + texts[int(lang[1:]) * 8][1][:80] + b"\x00\xff"
        padded = b"\n\n\n" + probe
        plain = -sum(np.log2(_chance(followers, padded[at - 3 : at], padded[at])) for at in range(3, len(padded)))
        tree = model.trees[lang]
        assert np.isclose(model.code_lengths([probe])[0, list(model.trees).index(lang)], plain)
        for context in (b"\n\n\n", probe[-50:-47], b"\xff\xfe\x00"):
            after = np.array([int.from_bytes(context + bytes([b])) for b in range(256)], np.uint32)
            assert np.isclose(np.exp2(-tree.code_lengths(after)).sum(), 1)
    assert [model.predict([t])[0][0] for _, t in texts] == [lang for lang, _ in texts]


def test_texts_longer_than_a_block_cost_the_sum_of_their_bytes(monkeypatch):
    model = fit_languages([b"kala malo sika", b"thorn strek"], ["aa", "bb"])
    raws = [b"", b"kala", b"malo sika " * 9, b"", b"x", b"strek thorn kala", b""]
    whole = model.code_lengths(raws)
    for size in (1, 2, 3, 5, 16):
        monkeypatch.setattr("patronage.llm.language_id.BLOCK_BYTES", size)
        assert np.allclose(model.code_lengths(raws), whole)
    assert not whole[[0, 3, 6]].any()


def test_held_out_languages_of_the_documents(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    model = train_languages(docs.where("doc_id % 3 != 0"))
    held = docs.where("doc_id % 3 = 0 AND text IS NOT NULL AND lang IS NOT NULL")
    right = held.select((language_prediction(F.col("text"), model)["lang_pred"] == F.col("lang")).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.97


def test_licence_phrases_equal_a_plain_search():
    automaton = NoticeAutomaton(PHRASES, NOTICES)
    phrases = [plain_words(p.encode()) for p in PHRASES.values()]
    notices = [plain_words(n.encode()) for n in (*PHRASES.values(), *NOTICES.values())]
    rng = random.Random(4)
    for _ in range(500):
        words = []
        while len(words) < 40:
            notice = rng.choice(notices)
            at = rng.randrange(len(notice))
            words += notice[at : at + rng.randrange(1, 12)] + [b"other"] * rng.randrange(2)
        places = [(i, p) for p, own in enumerate(phrases) for i in range(len(words)) if words[i : i + len(own)] == own]
        assert sorted(automaton.scan(words)[0]) == sorted(places)


def test_changed_licence_notice_is_still_covered(spark):
    text = NOTICES["mit-notice"].replace("free of charge", "at no cost").upper()
    rows = spark.createDataFrame([(t,) for t in [text, *ODD_TEXTS]], "text string").select(licence_matches(F.col("text")).alias("m")).collect()
    found = dict(zip(rows[0].m.notices, rows[0].m.coverage))
    assert 0.8 < found["mit-notice"] < 1
    assert [r.m.n_words for r in rows[1:4]] == [0, 0, 0]


def test_scattered_pieces_of_a_notice_are_no_span():
    automaton = NoticeAutomaton(PHRASES, NOTICES)
    notice = plain_words(NOTICES["mit-notice"].encode())
    place = automaton.names.index("mit-notice")
    pieces = [notice[i : i + 4] for i in range(0, len(notice), 4)]
    near = [w for piece in pieces for w in [*piece, *[b"other"] * 10]]
    far = [w for piece in pieces for w in [*piece, *[b"other"] * 11]]
    assert automaton.scan(near)[1][place].whole >= len(notice) - 2
    assert automaton.scan(far)[1][place].whole == 4
    span = automaton.scan([*far, *notice, *far])[1][place]
    assert span.whole == len(notice) and span.found == (len(far), len(far) + len(notice))


def test_named_licences_are_told_apart(spark):
    texts = {"lgpl": "under the GNU Lesser General Public License v3", "bsd-3-clause": "BSD 3-Clause License", "bsd-2-clause": "the BSD 2-clause license"}
    rows = spark.createDataFrame([(t,) for t in texts.values()], "text string").select(licence_matches(F.col("text")).alias("m")).collect()
    for label, row in zip(texts, rows):
        assert [n for n, share in zip(row.m.notices, row.m.coverage) if share >= jobs.LEAST_COVERAGE] == [label]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_hits_equal_a_plain_search(spark, block_bytes):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)]
    items = [(str(i), " ".join(rng.choices(words, k=k))) for i, k in enumerate([14, 11, 10, 4, 2])] + [("0", None), ("9", "")]
    texts = [" ".join([*rng.choices(words, k=20), *(rng.choice(items[:5])[1].split()), *rng.choices(words, k=9)]) for _ in range(60)] + ODD_TEXTS
    bench = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.h for r in docs.select("doc_id", benchmark_hits(F.col("text"), bench, 10, block_bytes).alias("h")).collect()}
    for i, text in enumerate(texts):
        own, hit, found = plain_words((text or "").encode()), set(), set()
        for name, item in items:
            item = (item or "").split()
            for w in {tuple(item[k : k + 10]) for k in range(max(1, len(item) - 9)) if item}:
                for at in range(len(own) - len(w) + 1):
                    if tuple(x.decode() for x in own[at : at + len(w)]) == w:
                        hit |= set(range(at, at + len(w)))
                        found.add(name)
        assert {p for a, b in zip(got[i].starts, got[i].stops) for p in range(a, b)} == hit
        assert (got[i].items, got[i].n_words) == (sorted(found), len(own))


def test_pseudonyms_keep_format_link_values_and_reverse(spark):
    # Invented personal data, made up for the test.
    text = (
        "Write und.34@mail7.example.com, call +1 (017) 555-7713 from 97.51.17.173. Card 4111 1111 1111 1111 or "
        "4111111111111111, born 1984-02-29 or 31/12/1999, number 123-45-6789."
    )
    clean = "Order 1234567812345678 of 2023-02-30 from 999.1.1.1 costs 12.50"
    rows = [(t,) for t in [text, clean, *ODD_TEXTS, "again 97.51.17.173"]]
    once = spark.createDataFrame(rows, "text string").select("text", pseudonymized(F.col("text"), F.lit("key")).alias("p"))
    got = once.select("text", F.col("p.text").alias("new"), "p.n_private", pseudonymized(F.col("p.text"), F.lit("key"), True)["text"].alias("back")).collect()
    assert all(r.back == r.text for r in got)
    assert got[0].n_private == 8 and all(r.new == r.text and r.n_private == 0 for r in got[1:-1])
    private = ["und.34@", "555-7713", "97.51.17.173", "1111 1111", "1984-02-29", "31/12/1999", "123-45-6789"]
    assert not any(p in got[0].new for p in private)
    assert got[-1].new.split()[1] in got[0].new  # the same address has the same pseudonym


def test_common_phone_and_date_formats_are_replaced(spark):
    # Invented personal data, made up for the test.
    phones = ["+14155552671", "+49 30 1234567", "+49 (0)30 1234567", "+33 1 23 45 67 89", "415-555-2671", "415.555.2671", "1-415-555-2671",
              "030 1234567", "0301234567", "01 23 45 67 89", "(030) 1234567"]
    dates = ["31.12.2020", "1/5/2020", "12/31/2020", "5/17/2021", "29.2.2020", "02/29/2020", "7.11.1999", "17-05-1984", "01/5/2020", "03.04.2021", "2020/12/31", "2020-12-31T10:00:00"]
    wrong = ["31.02.2021", "13/13/2020", "1.5.1850", "05/2020", "3.14159", "0.12345678", "12.50"]
    rows = [(f"see {v}, {i} times",) for i in range(3) for v in phones + dates + wrong]
    for key in ("one", "two"):
        once = spark.createDataFrame(rows, "old string").select("old", pseudonymized(F.col("old"), F.lit(key)).alias("p"))
        got = once.select("old", F.col("p.text").alias("new"), F.col("p.n_private").alias("n")).select("old", "new", "n", pseudonymized(F.col("new"), F.lit(key), True)["text"].alias("back")).collect()
        assert [r.back for r in got] == [r.old for r in got]
        assert [r.old for r in got if not r.n] == [r[0] for r in rows if r[0][4:].split(",")[0] in wrong]


def test_accounts_and_dates_in_words_are_replaced(spark):
    # Account numbers from public format examples; all else is made up for the test.
    accounts = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "FR1420041010050500013M02606", "NO93 8601 1117 947"]
    dates = ["March 5, 2020", "May 31, 1984", "5 March 2020", "29 February 2020", "December 12, 1999"]
    wrong = ["DE88 3704 0044 0532 0130 00", "February 30, 2020", "31 June 2021", "March 5, 1850", "AB12 CD34", "May 2020", "SKU AB12 3456 7890 XY"]
    rows = [(f"{lead}{v}{tail}",) for v in accounts + dates + wrong for lead, tail in (("", ""), ("paid from ", ", THEN CLOSED"), ("(", " TODAY"))]
    once = spark.createDataFrame(rows, "old string").select("old", pseudonymized(F.col("old"), F.lit("key")).alias("p")).select("old", "p.*")
    got = once.select("*", pseudonymized(F.col("text"), F.lit("key"), True)["text"].alias("back")).collect()
    assert [r.back for r in got] == [r.old for r in got]
    assert [r.old for r in got if not r.n_private] == [r[0] for r in rows if any(w in r[0] for w in wrong)]
    for r in got:
        for account in re.findall(r"[A-Z]{2}\d\d ?[A-Z\d]{4}[A-Z\d ]*\d", r.text if r.n_private else ""):
            plain = account.replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_no_plan_shows_the_secret_key(spark, tiny_dir):
    spark.conf.set(jobs.PSEUDONYM_SECRET, "made-up-key")
    try:
        replaced = jobs.private_data_pseudonyms(spark, tiny_dir)
    finally:
        spark.conf.unset(jobs.PSEUDONYM_SECRET)
    assert replaced.where("n_private > 0").count() > 0
    assert "made-up-key" not in replaced._jdf.queryExecution().toString()
    known = with_secret(replaced, "made-up-key").select("doc_id", pseudonymized(F.col("text"), F.col("secret"), True)["text"].alias("text"))
    assert known.exceptAll(spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text")).count() == 0


def test_fingerprints_show_shared_text(spark):
    a, b = (" ".join(_sentences(CALM + [f"v{i}{s}" for i in range(300)], 25, s)) for s in (6, 7))
    half = a[: len(a) // 2] + b[len(b) // 2 :]
    df = spark.createDataFrame([(t,) for t in (a, a, half, b, *ODD_TEXTS)], "text string").coalesce(1)
    rows = df.select(anchor_fingerprint(syncmer_anchors(F.col("text"))).alias("s")).crossJoin(
        spark.createDataFrame([(a,)], "text string").select(anchor_fingerprint(syncmer_anchors(F.col("text"))).alias("o"))
    )
    got = rows.select(fingerprint_text(F.col("s")).alias("f"), likeness(F.col("s"), F.col("o")).alias("near")).collect()
    assert got[0].f == got[1].f and got[0].near == 1
    assert 0.25 < got[2].near < 0.75 and got[3].near < 0.1
    assert [r.f for r in got[4:7]] == [""] * 3 and all(0 <= r.near <= 1 for r in got)


def test_likeness_sees_a_passage_in_long_texts_and_its_order(spark):
    rng = random.Random(9)
    first, second = ([f"{name}{rng.randrange(10**6)}" for _ in range(8000)] for name in "xy")
    passage = [f"p{i}" for i in range(100)]
    texts = [first + passage, second[:3000] + passage + second[3000:], second, first[4000:] + first[:4000]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    prints = spark.createDataFrame(rows, "i int, text string").select("i", anchor_fingerprint(syncmer_anchors(F.col("text"))).alias("f"))
    other = prints.where("i = 0").select(F.col("f").alias("o"))
    near = {r.i: r.near for r in prints.crossJoin(other).select("i", likeness(F.col("f"), F.col("o")).alias("near")).collect()}
    assert near[0] == 1 and near[2] == 0
    assert abs(near[1] - 100 / 8100) < 0.002
    assert abs(near[3] - 0.5) < 0.02
