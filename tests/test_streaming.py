"""Streams and incremental state: restarts neither lose nor repeat rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronage.plans import streams
from patronage.streaming import daily_revenue, incremental, ingest
from tests.helpers import ts


def _split_by_load_month(src, dest, parts):
    """Write the input lines as several files, earliest loads first (made up for the test)."""
    table = pq.read_table(src)
    df = table.to_pandas().sort_values("loaded_at")
    chunks = [df.iloc[i * len(df) // parts:(i + 1) * len(df) // parts] for i in range(parts)]
    os.makedirs(dest, exist_ok=True)
    names = []
    for i, c in enumerate(chunks):
        name = os.path.join(dest, f"lines_{i:02d}.parquet")
        pq.write_table(__import__("pyarrow").Table.from_pandas(c, schema=table.schema, preserve_index=False), name)
        names.append(name)
    return names


@pytest.fixture()
def staged(tiny_dir, tmp_path):
    full = tmp_path / "all"
    files = _split_by_load_month(f"{tiny_dir}/invoice_lines.parquet", str(full), 4)
    return tmp_path, files


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_ingest_stream_resumes_without_loss_or_duplicates(spark, staged, tiny_dir):
    tmp, files = staged
    src = tmp / "arriving"
    src.mkdir()
    landing, ckpt = str(tmp / "landing"), str(tmp / "ckpt")
    for i, f in enumerate(files):
        os.link(f, src / os.path.basename(f))
        q = ingest.start_invoice_ingest(spark, str(src), landing, ckpt)
        q.awaitTermination()
        if i == 1:  # a second restart with nothing new changes nothing
            again = ingest.start_invoice_ingest(spark, str(src), landing, ckpt)
            again.awaitTermination()
    from patronage.sources.invoices import normalize_landing

    want = normalize_landing(spark.read.parquet(f"{tiny_dir}/invoice_lines.parquet"))
    got = ingest.read_landing(spark, landing)
    assert got.count() == want.count()
    assert _rows(got) == _rows(want)


def test_daily_revenue_stream_restarts_do_not_double_count(spark, staged, tiny_dir):
    tmp, files = staged
    src = tmp / "arriving"
    src.mkdir()
    out, ckpt = str(tmp / "daily"), str(tmp / "ckpt")
    for f in files:
        os.link(f, src / os.path.basename(f))
        daily_revenue.start_daily_revenue(spark, str(src), out, ckpt).awaitTermination()
    daily_revenue.start_daily_revenue(spark, str(src), out, ckpt).awaitTermination()
    got = {r.invoice_day: r for r in daily_revenue.read_daily_revenue(spark, out).collect()}
    full = spark.read.parquet(f"{tiny_dir}/invoice_lines.parquet")
    want = {r.invoice_day: r for r in daily_revenue.daily_totals(daily_revenue.day_partials(full)).collect()}
    assert got.keys() == want.keys()
    for d, w in want.items():
        g = got[d]
        assert (g.lines, g.invoices, g.late_lines) == (w.lines, w.invoices, w.late_lines)
        assert g.revenue == pytest.approx(w.revenue, rel=1e-9, abs=1e-9)
    assert any(w.late_lines > 0 for w in want.values())


def test_incremental_state_equals_recomputation_after_every_step(spark, tiny_dir, tmp_path):
    lines = spark.read.parquet(f"{tiny_dir}/invoice_lines.parquet")
    state = str(tmp_path / "state")
    first = incremental.apply_pending(lines, state, max_days=3)
    assert len(first) == 3
    mid = incremental.apply_pending(lines, state, max_days=40)
    day = mid[-1]
    landed = lines.where(F.to_date("loaded_at") <= F.lit(day))
    mid_state = incremental.current_state(spark, state)
    want_mid = incremental.customer_state(landed)
    assert _rows(mid_state.drop("net_spend")) == _rows(want_mid.drop("net_spend"))
    mid_spend = {r.customer_id: r.net_spend for r in mid_state.collect()}
    for r in want_mid.collect():
        assert mid_spend[r.customer_id] == pytest.approx(r.net_spend, rel=1e-9, abs=1e-6)
    last_day = lines.agg(F.max(F.to_date("loaded_at"))).first()[0]
    rest = incremental.apply_pending(lines, state)
    assert rest and rest[0] > day and rest[-1] < last_day  # the last day may still grow
    assert incremental.apply_pending(lines, state) == []  # re-running applies nothing
    assert incremental.apply_pending(lines, state, through_day=last_day) == [last_day]
    assert incremental.apply_pending(lines, state, through_day=last_day) == []
    final = incremental.current_state(spark, state)
    want = incremental.customer_state(lines)
    assert _rows(final.drop("net_spend")) == _rows(want.drop("net_spend"))
    got_spend = {r.customer_id: r.net_spend for r in final.collect()}
    for r in want.collect():
        assert got_spend[r.customer_id] == pytest.approx(r.net_spend, rel=1e-9, abs=1e-6)
    early = first[-1]
    as_of = incremental.state_as_of(spark, state, early)
    want_early = incremental.customer_state(lines.where(F.to_date("loaded_at") <= F.lit(early)))
    assert _rows(as_of.drop("net_spend")) == _rows(want_early.drop("net_spend"))


def test_a_landing_day_that_arrives_in_two_parts_is_applied_whole(spark, tmp_path):
    rows = [(1.0, "a", ts("2011-01-03 10:00"), 1, 2.0, ts("2011-01-03 12:00")), (2.0, "b", ts("2011-01-04 09:00"), 1, 3.0, ts("2011-01-04 10:00")),
            (2.0, "c", ts("2011-01-04 18:00"), 1, 4.0, ts("2011-01-04 20:00")), (3.0, "d", ts("2011-01-05 09:00"), 1, 5.0, ts("2011-01-05 10:00"))]
    schema = "customer_id double, invoice_no string, invoice_date timestamp_ntz, quantity bigint, unit_price double, loaded_at timestamp_ntz"
    state = str(tmp_path / "state")
    for landed in (2, 4):
        incremental.apply_pending(spark.createDataFrame(rows[:landed], schema), state)
    got = {r.customer_id: r.lines for r in incremental.current_state(spark, state).collect()}
    assert got == {"1": 1, "2": 2}


def test_streams_read_a_table_of_part_files_like_a_single_file(spark, tiny_dir, tmp_path):
    lines = spark.read.parquet(f"{tiny_dir}/invoice_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    for job in (streams.stream_invoice_ingest, streams.streaming_daily_revenue):
        whole, parts = job(spark, tiny_dir), job(spark, str(tmp_path))
        if "revenue" in whole.columns:
            whole, parts = (d.withColumn("revenue", F.round("revenue", 4)) for d in (whole, parts))
        assert whole.count() > 0 and _rows(parts) == _rows(whole)
