"""The corpus jobs' result columns, against plain Python over whole tables."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest
import xxhash

from patronage.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
RULES = (  # host, start of the path, verdict
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"),
)


def _words(text):
    return WORD.findall((text or "").translate(UPPER))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _table(spark, tables, name):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]


def _sorted(rows):
    return sorted(rows, key=repr)


def test_licence_labels(spark, tables):
    phrases = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    expected = []
    for doc in _table(spark, tables, "documents"):
        words = _words(doc["text"])
        places = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected.append((doc["doc_id"], len(words), len(places), min(starts, default=None), max(starts, default=None), labels))
    got = jobs.licence_labels(spark, tables).collect()
    assert _sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == _sorted(expected)
    assert all({*r.base_labels.split(",")} - {""} <= {*r.labels.split(",")} and 0 <= r.score <= 1 for r in got)


def test_benchmark_contamination(spark, tables):
    windows = defaultdict(set)
    for item in _table(spark, tables, "benchmark"):
        words = _words(item["text"])
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(item["item_id"] or "")
    sizes = {len(w) for w in windows}
    expected = []
    for doc in _table(spark, tables, "documents"):
        words, hit, items = _words(doc["text"]), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                found = windows.get(tuple(words[i : i + size]))
                if found:
                    hit |= {*range(i, i + size)}
                    items |= found
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        expected.append((doc["doc_id"], len(words), len(hit), len(items), digest, bool(hit)))
    assert _sorted(map(tuple, jobs.benchmark_contamination(spark, tables).collect())) == _sorted(expected)


def test_near_duplicates(spark, tables):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    docs = [(d["doc_id"], fingerprint(d["text"])) for d in _table(spark, tables, "documents") if d["doc_id"] is not None]
    distinct = sorted({f for _, f in docs})
    parent = {f: f for f in distinct}

    def root(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if (a ^ b).bit_count() <= 3:
                parent[root(a)] = root(b)
    least = {}
    for doc_id, f in docs:
        least[root(f)] = min(doc_id, least.get(root(f), doc_id))
    got = [r for r in jobs.near_duplicates(spark, tables).collect() if r.doc_id is not None]
    assert _sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == _sorted((d, f"{f:016x}", least[root(f)]) for d, f in docs)


def test_url_verdicts(spark, tables):
    expected = []
    for page in _table(spark, tables, "pages"):
        _, scheme, rest = (page["url"] or "").partition("://")
        host = re.match(r"[^/?#]*", rest).group() if scheme else ""
        path = re.match(r"[^?#]*", rest[len(host) :]).group() if scheme else ""
        host = host.translate(UPPER)
        fits = [(len(d + s), d + s, v) for d, s, v in RULES if (host == d or host.endswith("." + d)) and path.startswith(s)]
        expected.append((page["page_id"], host, path, *(max(fits)[1:] if fits else (None, None))))
    got = jobs.url_verdicts(spark, tables).collect()
    assert {r.verdict for r in got} <= {"allow", "block"}
    assert _sorted((r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in got) == _sorted(expected)


@pytest.mark.parametrize("job, folds, held", [(jobs.language_predictions, 4, 2), (jobs.toxicity_scores, 5, 0)])
def test_predictions_cover_every_document(spark, tables, job, folds, held):
    docs = [d["doc_id"] for d in _table(spark, tables, "documents")]
    got = job(spark, tables).collect()
    assert _sorted(r.doc_id for r in got) == _sorted(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held) for r in got if r.doc_id is not None)
    assert all(0 <= r.score <= 1 for r in got)


def test_packed_sequences_have_no_gaps(spark, tables):
    sequences, documents = defaultdict(list), defaultdict(int)
    for r in jobs.packed_sequences(spark, tables).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id] += 1
    assert {d["doc_id"] for d in _table(spark, tables, "documents")} == set(documents)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= jobs.SEQUENCE_TOKENS
