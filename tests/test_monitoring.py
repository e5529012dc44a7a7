"""Elbow sweep, feature drift, model changes and CSV landing, against brute force and hand-made rows."""

import math
import random

import pytest

from patronage.operators.elbow import metric_elbow_sweep
from patronage.operators.monitoring import feature_drift, segment_migration
from patronage.session import path_exists
from patronage.sources.csv import ingest_invoice_csv
from patronage.sources.invoices import MissingColumnsError
from tests.helpers import CLEAN_SCHEMA, clean_line, ts


def _least_inertia(values, k):
    """The best grouping of sorted values into at most k intervals, by trying every cut."""
    def cost(part):
        mean = sum(part) / len(part)
        return sum((v - mean) ** 2 for v in part)

    best = [0.0] + [cost(values[:j]) for j in range(1, len(values) + 1)]
    for _ in range(k - 1):
        best = [0.0] + [min(best[i] + (cost(values[i:j]) if i < j else 0) for i in range(j + 1)) for j in range(1, len(values) + 1)]
    return best[-1]


def test_elbow_sweep_is_close_to_the_best_grouping(spark):
    rng = random.Random(1)
    spend = sorted(round(rng.lognormvariate(5, 2), 2) for _ in range(70))
    rows = [(v, float(i % 3), None) for i, v in enumerate(spend)]
    got = {(r.metric, r.k): r.inertia for r in metric_elbow_sweep(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert len(got) == 27
    for k in range(1, 10):
        least = _least_inertia(spend, k)
        assert least * (1 - 1e-9) <= got["a", k] <= 1.05 * least
        assert (got["b", k] == pytest.approx(0, abs=1e-9)) == (k >= 3) and got["c", k] == 0


def test_feature_drift_of_hand_made_customers(spark):
    old, new = ts("2011-01-31 00:00:00"), ts("2011-02-28 00:00:00")
    rows = [(old, 0.0)] * 8 + [(old, 5.0)] * 2 + [(new, 0.0)] * 1 + [(new, 5.0)] * 3
    got = feature_drift(spark.createDataFrame(rows, "snapshot timestamp_ntz, x double"), old, ["x"]).collect()
    # The deciles are 0 and, the ninth, 5; so the bins hold the zeros, the fives and nothing.
    assert len(got) == 1 and got[0].snapshot == new and got[0].customers == 4
    assert (got[0].reference_mean, got[0].current_mean) == (1.0, 3.75)
    assert got[0].psi == pytest.approx((0.25 - 0.8) * math.log(0.25 / 0.8) + (0.75 - 0.2) * math.log(0.75 / 0.2))
    empty = spark.createDataFrame([(new, 1.0)], "snapshot timestamp_ntz, x double")
    assert feature_drift(empty, old, ["x"]).count() == 0


def test_segment_migration_counts_everyone(spark):
    lines = [clean_line("a", "1", "2011-01-05 10:00:00", 10), clean_line("a", "2", "2011-02-28 00:00:00", 7), clean_line("b", "3", "2011-02-28 00:00:01", 5)]
    snapshots = [ts(f"{d} 00:00:00") for d in ("2011-01-31", "2011-02-28", "2011-03-31")]
    got = sorted(segment_migration(spark.createDataFrame(lines, CLEAN_SCHEMA), snapshots).collect())
    assert [(r.snapshot.month, r.customers, r.spend) for r in got if r.from_segment != "New"] == [(2, 1, 7.0), (3, 1, 0.0)]
    assert [(r.snapshot.month, r.customers, r.share, r.spend) for r in got if r.from_segment == "New"] == [(3, 1, 1.0, 5.0)]


HEADER = "country,invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id\n"


def test_csv_landing_keeps_odd_text(spark, tmp_path):
    source = tmp_path / "in.csv"
    texts = [' NA, "x" \\ ', "two\nlines\r\nof É", "", "\\", '"']  # made up to be hard to read back
    body = "".join('UK,A{},S,"{}",3,2011-01-02 03:04:05.000006,0.1,10001.0\n'.format(i, t.replace('"', '""')) for i, t in enumerate(texts))
    source.write_bytes((HEADER + body + ",B,S,,1,2011-01-02 00:00:00,2,\n").encode("latin-1"))
    got = ingest_invoice_csv(spark, str(source), str(tmp_path / "out")).orderBy("invoice_no").collect()
    assert [r.description for r in got] == [*texts, None]
    assert got[0].invoice_date == ts("2011-01-02 03:04:05.000006") and (got[0].customer_id, got[0].quantity, got[0].unit_price) == ("10001", 3, 0.1)
    assert (got[-1].country, got[-1].customer_id) == (None, None)


@pytest.mark.parametrize("text", [HEADER + "UK,A,S,d,3.5,2011-01-02 00:00:00,1,1.0\n", HEADER + "UK,A,S,d,3\n", HEADER.replace("country", "land")])
def test_csv_landing_fails_on_bad_files(spark, tmp_path, text):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(MissingColumnsError if "land" in text else Exception, match="required|unparsable|MALFORMED|FAILED_READ"):
        ingest_invoice_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert not path_exists(spark, str(tmp_path / "out" / "_SUCCESS")) and not list(tmp_path.glob("out/*.parquet"))


def test_csv_landing_takes_misfits_as_null_if_lenient(spark, tmp_path):
    # Made-up lines, one with values that are no numbers or dates.
    source = tmp_path / "in.csv"
    source.write_text(
        "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country\n"
        "A1,S,mug,3,2010-12-01 08:26:00,2.5,17850.0,France\nA2,S,mug,many,soon,cheap,guest,France\n"
    )
    with pytest.raises(Exception, match="unparsable"):
        ingest_invoice_csv(spark, str(source), str(tmp_path / "strict"))
    good, bad = ingest_invoice_csv(spark, str(source), str(tmp_path / "lenient"), strict=False).orderBy("invoice_no").collect()
    assert (good.quantity, good.unit_price, good.customer_id, str(good.invoice_date)) == (3, 2.5, "17850", "2010-12-01 08:26:00")
    assert (bad.quantity, bad.unit_price, bad.customer_id, bad.invoice_date, bad.country) == (None, None, None, None, "France")
