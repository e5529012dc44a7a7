"""Cleaning and feature operators on small tables built here (one flaw per row)."""

import pytest
from pyspark.sql import functions as F

from patronage.operators import cleaning as cl
from patronage.operators import features as feat
from patronage.sources.invoices import MissingColumnsError, require_columns
from patronage.sources.jdbc import read_sql
from tests.helpers import CLEAN_SCHEMA, LINE_SCHEMA, clean_line, line


def test_clean_drops_unknown_customers_and_returns(spark):
    rows = [
        line("A001", "ABC", 1, "2021-01-01 00:00:00", 10.0, 1.0, "UK"),
        line("A002", "DEF", 2, "2021-01-02 00:00:00", 20.0, 2.0, "US"),
        line("A003", "GHI", -5, "2021-01-03 00:00:00", 1000.0, None, "Unspecified"),
        line("A004", "JKL", 4, "2021-01-04 00:00:00", 40.0, 4.0, "CA"),
    ]
    out = cl.clean_invoice_lines(spark.createDataFrame(rows, LINE_SCHEMA)).orderBy("customer_id").collect()
    assert [r.customer_id for r in out] == ["1", "2", "4"]
    assert [r.total_sales for r in out] == [10.0, 40.0, 160.0]
    assert [r.country for r in out] == ["UK", "US", "CA"]


def test_country_mode_ties_go_to_smallest_value(spark):
    rows = [line(f"I{i}", "A", 1, "2021-01-01 00:00:00", 1.0, float(i), c) for i, c in enumerate(["UK", "US", "CA", None])]
    out = cl.impute_mode(spark.createDataFrame(rows, LINE_SCHEMA), "country")
    assert sorted(r.country for r in out.collect()) == ["CA", "CA", "UK", "US"]


def test_zscore_uses_sample_sd_on_survivors(spark):
    df = spark.createDataFrame([(str(i), q, 1) for i, q in enumerate([1, 2, 3, 100, 5])],
                               "customer_id string, quantity long, unit_price long")
    assert cl.zscore_filter(df, ["quantity"], 2.0).count() == 5  # z(100) = 1.788
    assert cl.zscore_filter(df, ["quantity"], 1.5).count() == 4


def test_constant_column_keeps_every_row(spark):
    df = spark.createDataFrame([(str(i), 7, 1.0) for i in range(4)], "customer_id string, quantity long, unit_price double")
    assert cl.zscore_filter(df, ["quantity", "unit_price"]).count() == 4
    assert cl.zscore_filter_joint(df, ["quantity", "unit_price"]).count() == 4


def test_rfm_counts_invoices_and_floors_elapsed_days(spark):
    rows = [
        clean_line("1", "a", "2021-01-01 00:00:00", 100),
        clean_line("1", "b", "2021-01-05 00:00:00", 200),
        clean_line("2", "c", "2021-01-02 00:00:00", 50),
        clean_line("2", "d", "2021-01-03 00:00:00", 75),
        clean_line("2", "e", "2021-01-10 00:00:00", 150),
        clean_line("3", "f", "2021-01-14 10:00:00", 5),
        clean_line("4", "g", "2021-01-15 10:00:00", 5),
    ]
    out = {r.customer_id: r for r in feat.rfm_features(spark.createDataFrame(rows, CLEAN_SCHEMA), "2021-01-15").collect()}
    assert (out["1"].recency, out["1"].frequency, out["1"].monetary) == (10, 2, 300.0)
    assert (out["2"].recency, out["2"].frequency, out["2"].monetary) == (5, 3, 275.0)
    assert out["3"].recency == 0 and out["4"].recency == -1


def test_purchase_summary_by_calendar_day(spark):
    rows = [
        clean_line("c", "1", "2021-01-01 09:00:00", 10),
        clean_line("c", "2", "2021-01-05 09:00:00", 20),
        clean_line("c", "3", "2021-01-05 18:00:00", 30),
        clean_line("c", "4", "2021-01-10 09:00:00", 70),
    ]
    s = feat.purchase_summary(spark.createDataFrame(rows, CLEAN_SCHEMA), "2021-01-15").first()
    assert (s.frequency, s.recency, s.t, s.monetary_value) == (2.0, 9.0, 14.0, 60.0)


def test_snapshot_window_edges(spark):
    rows = [
        clean_line("c", "old", "2021-01-01 00:00:00", 10),  # exactly s - w: tenure only
        clean_line("c", "in", "2021-04-01 00:00:00", 20),  # exactly s: a feature
        clean_line("c", "fut", "2021-06-30 00:00:00", 30),  # exactly s + w: a target
    ]
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    f = feat.snapshot_features(df, "2021-04-01", 90).first()
    assert (f.frequency, f.spend_last_90d, f.recency, f.customer_tenure_days) == (1, 20.0, 0, 90)
    t = feat.snapshot_targets(df, "2021-04-01", 90).first()
    assert (t.future_purchases, t.clv_90d, t.churn_90d) == (1, 30.0, 0)
    with pytest.raises(ValueError):
        feat.snapshot_features(df, "2021-04-01", 0)


def test_later_lines_never_change_a_snapshot(spark):
    early = [clean_line("c", f"i{i}", f"2021-03-{10 + i} 12:00:00", 10 + i) for i in range(5)]
    late = [clean_line("c", "x", "2021-04-02 00:00:00", 999), clean_line("d", "y", "2021-05-01 00:00:00", 5)]
    a = feat.snapshot_features(spark.createDataFrame(early, CLEAN_SCHEMA), "2021-04-01").collect()
    b = feat.snapshot_features(spark.createDataFrame(early + late, CLEAN_SCHEMA), "2021-04-01").collect()
    assert a == b


def test_standardize_uses_population_sd(spark):
    df = spark.createDataFrame([("1", 1, 10, 4.6), ("2", 2, 20, 5.3), ("3", 3, 30, 5.7)],
                               "customer_id string, recency long, frequency long, monetary_log double")
    z = {r.customer_id: r for r in feat.standardize(df, ["recency", "frequency", "monetary_log"]).collect()}
    assert z["1"].recency_z == pytest.approx(-1.2247449, abs=1e-6)
    assert z["2"].recency_z == pytest.approx(0.0, abs=1e-12)
    assert sum(r.monetary_log_z for r in z.values()) == pytest.approx(0.0, abs=1e-9)


def test_required_columns_are_checked(spark):
    df = spark.createDataFrame([(1, "A")], "customer_id long, invoice_no string")
    with pytest.raises(MissingColumnsError):
        require_columns(df, ["customer_id", "invoice_no", "quantity"])
    assert require_columns(df, ["invoice_no"]) is df


def test_sql_source_needs_connection_and_query(spark):
    with pytest.raises(ValueError):
        read_sql(spark, None, "SELECT 1")
    with pytest.raises(ValueError):
        read_sql(spark, "jdbc:derby:memory:x", "  ")


def test_clean_is_independent_of_partitioning(spark, tiny_dir):
    from patronage.sources.invoices import read_invoice_lines

    lines = read_invoice_lines(spark, f"{tiny_dir}/invoice_lines.parquet")
    a = cl.clean_invoice_lines(lines).groupBy().agg(F.count("*"), F.sum("total_sales")).first()
    b = cl.clean_invoice_lines(lines.repartition(13)).groupBy().agg(F.count("*"), F.sum("total_sales")).first()
    assert a[0] == b[0] and a[1] == pytest.approx(b[1], rel=1e-12)


def test_csv_source_and_type_normalization(spark, tmp_path):
    from patronage.operators.cleaning import normalize_types
    from patronage.sources.csv import read_invoice_csv

    # made-up lines for the test; one has a bad date and one a fractional customer number
    path = tmp_path / "lines.csv"
    path.write_bytes(
        "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country\n"
        'A1,X,"Caf\xe9, large",2,2011-01-02 10:00:00,1.5,17850.0,France\n'
        "A2,Y,Mug,1,not a date,2.0,17850.6,UK\n"
        "A3,Z,,3,2011-01-03 00:00:00,0.5,,NA\n".encode("ISO-8859-1")
    )
    raw = read_invoice_csv(spark, str(path))
    rows = {r.invoice_no: r for r in raw.collect()}
    assert rows["A1"].description == "Café, large" and rows["A3"].customer_id is None
    assert rows["A3"].country == "NA"
    assert read_invoice_csv(spark, str(path), null_values="NA").where("country IS NULL").count() == 1
    lenient = {r.invoice_no: r for r in normalize_types(raw, strict=False).collect()}
    assert lenient["A1"].customer_id == "17850" and lenient["A2"].customer_id == "17851"
    assert lenient["A2"].invoice_date is None and lenient["A1"].quantity == 2
    with pytest.raises(Exception):
        normalize_types(raw, strict=True).collect()
    ok = normalize_types(raw.where("invoice_no <> 'A2'"), strict=True).collect()
    assert {r.customer_id for r in ok} == {"17850", None}


def test_window_counters(spark):
    rows = [clean_line("c", "a", "2021-03-01 00:00:00", 10, qty=2), clean_line("c", "a", "2021-03-25 00:00:00", 5),
            clean_line("c", "b", "2021-03-30 00:00:00", 7, qty=4), clean_line("d", "z", "2021-01-01 00:00:00", 1)]
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    o = {r.customer_id: r.orders_last_7d for r in feat.orders_in_window(df, "2021-03-31", 7).collect()}
    s = {r.customer_id: r.spend_last_30d for r in feat.spend_in_window(df, "2021-03-31", 30).collect()}
    b = {r.customer_id: r.avg_basket_size for r in feat.avg_basket_size(df).collect()}
    assert o == {"c": 2} and s == {"c": 12.0} and b["c"] == 3.5


def test_cohort_retention_counts_months_since_first_purchase(spark):
    from patronage.operators.profiling import cohort_retention

    rows = [clean_line("a", "1", "2020-11-30 23:59:00", 5), clean_line("a", "2", "2021-01-01 00:00:00", 5),
            clean_line("a", "3", "2021-01-20 00:00:00", 5), clean_line("b", "4", "2020-11-02 10:00:00", 5),
            clean_line("c", "5", "2020-12-15 00:00:00", 5)]
    got = {(r.cohort, r.months_since): (r.customers, r.cohort_size, r.retention)
           for r in cohort_retention(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()}
    assert got == {("2020-11", 0): (2, 2, 1.0), ("2020-11", 2): (1, 2, 0.5), ("2020-12", 0): (1, 1, 1.0)}


def test_strict_typing_fails_without_ansi_too(spark):
    from patronage.operators.cleaning import normalize_types

    df = spark.createDataFrame([("A1", "X", "Mug", "2", "2011-13-45 10:00:00", "1.5", "17850", "UK")],
                               ", ".join(f"{c} string" for c in ("invoice_no", "stock_code", "description", "quantity",
                                                                  "invoice_date", "unit_price", "customer_id", "country")))
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="unparsable invoice_date"):
            normalize_types(df, strict=True).collect()
        assert normalize_types(df, strict=False).first().invoice_date is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_cleaning_filters_reach_the_scan(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/invoice_lines.parquet")
    rules = cl.cleaning_rules(lines)
    clean = cl.clean_invoice_lines(lines, rules=rules)
    steps = cl.zscore_filter(cl.line_revenue(cl.drop_returns(cl.impute_mode(cl.with_customer_text(cl.drop_missing(lines, ["customer_id"]))))), ["quantity", "unit_price"])
    assert clean.count() == steps.count() and clean.exceptAll(steps.select(*clean.columns)).count() == 0
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # or the plan's text is cut
    plan = clean.select("customer_id", "total_sales")._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters") : plan.index("ReadSchema")]
    assert "LessThanOrEqual(quantity" in pushed and "LessThanOrEqual(unit_price" in pushed and "IsNotNull(customer_id)" in pushed
    assert "country" not in plan[plan.index("ReadSchema") :] and "Join" not in plan and "Exchange" not in plan
