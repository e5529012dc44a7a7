"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "invoice_lines",
    "score_requests",
    "campaign_requests",
    "action_playbook",
    "next_action_rules",
    "score_segments",
    "model_runs",
)


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, digits: int = 7):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted(((canon(k), canon(x)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=False), digits)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return canon(float(v))
    except Exception:
        pass
    return v


def _split(row):
    """Exact part (everything but floats) and float part of a canonical row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<f>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), floats


def _close(a, b, rel):
    return all(abs(x - y) <= rel * max(1.0, abs(x), abs(y)) for x, y in zip(a, b))


def multiset_diff(got_rows, want_rows, rel=1e-6):
    """Rows of each side without a partner on the other (floats matched within ``rel``)."""
    groups = {}
    for r in want_rows:
        k, f = _split(r)
        groups.setdefault(k, []).append(f)
    only_got = []
    for r in got_rows:
        k, f = _split(r)
        cands = groups.get(k)
        hit = None
        if cands:
            for i, c in enumerate(cands):
                if _close(f, c, rel):
                    hit = i
                    break
        if hit is None:
            only_got.append(r)
        else:
            cands.pop(hit)
    only_want = [k for k, fs in groups.items() for _ in fs]
    return only_got, only_want


def assert_same(df, sql, tables_dir, rel=1e-6):
    con = duck(tables_dir)
    rel_ = con.execute(sql)
    duck_cols = [d[0] for d in rel_.description]
    assert list(df.columns) == duck_cols, (df.columns, duck_cols)
    want = [tuple(canon(x, 17) for x in r) for r in rel_.fetchall()]
    got = [tuple(canon(x, 17) for x in r) for r in df.collect()]
    only_got, only_want = multiset_diff(got, want, rel)
    if only_got or only_want:
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n"
            f"only in spark: {only_got[:5]}\nonly in sql: {only_want[:5]}"
        )
