"""Exact distributed ranks and quantiles against brute force; bands, metrics and economics."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.functions.ranking import average_rank_pct, cumulative_counts, exact_percentiles
from patronage.operators import decisioning as dec
from patronage.operators import reports as rep


@pytest.mark.parametrize("ranges", [None, 7])
def test_average_tie_rank(spark, ranges):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 2, 2, 3])], "k string, v double")
    out = {r.k: r.pct for r in average_rank_pct(df, "k", "v", "pct", ranges=ranges).collect()}
    assert [out[k] for k in "0123"] == [0.25, 0.625, 0.625, 1.0]


@pytest.mark.parametrize("ranges", [None, 7])
def test_exact_percentiles_match_numpy_with_ties_and_groups(spark, ranges):
    rng = np.random.default_rng(7)
    rows = [(str(g), float(v)) for g in range(3) for v in rng.integers(0, 40, size=200 + 37 * g)]
    rows += [("3", 5.0)]  # a group with a single value
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.8, 1.0]
    got = {(r.g, r.p): r.q for r in exact_percentiles(df, "v", probs, group_cols=["g"], ranges=ranges).collect()}
    for g in "0123":
        vals = np.array([v for k, v in rows if k == g])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


@pytest.mark.parametrize("ranges", [None, 7])
def test_cumulative_counts_descending(spark, ranges):
    df = spark.createDataFrame([(float(v), lab) for v, lab in [(3, 1), (1, 0), (2, 1), (2, 0), (5, 1)]], "v double, y int")
    cum = {r.value: r for r in cumulative_counts(df, "v", {"pos": F.col("y")}, descending=True, ranges=ranges).collect()}
    assert cum[5.0].cnt_before == 0 and cum[3.0].cnt_before == 1 and cum[2.0].cnt_before == 2
    assert cum[1.0].pos_before == 3 and cum[1.0].cnt_total == 5


def test_clv_bands_collapse_tied_edges(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([0, 0, 0, 10, 20, 30])], "customer_id string, clv double")
    got = [r.clv_band for r in dec.clv_bands(df).orderBy("clv", "customer_id").collect()]
    assert got == ["Low", "Low", "Low", "Occasional", "Active", "Loyal"]


def test_churn_bands(spark):
    df = spark.createDataFrame([(0.2,), (0.5,), (0.51,), (None,)], "p double")
    assert [r.b for r in df.select(dec.churn_band(F.col("p")).alias("b")).collect()] == ["Low", "Moderate", "High", "High"]
    four = spark.createDataFrame([(0.0,), (0.2,), (0.8,), (1.0,), (1.2,), (-0.1,)], "p double")
    assert [r.b for r in four.select(dec.churn_band_four(F.col("p")).alias("b")).collect()] == [
        "Low Risk", "Low Risk", "High Risk", "Very High Risk", None, None]


def _recs(spark, rows):
    return spark.createDataFrame(
        rows, "customer_id string, clv double, churn_probability double, clv_band string, churn_risk string, "
              "priority_score double")


def test_campaign_economics_and_validation(spark):
    recs = _recs(spark, [("a", 1000.0, 0.5, "Loyal", "Moderate", 0.9), ("b", 1000.0, 0.5, "Loyal", "Moderate", 0.8)])
    reqs = spark.createDataFrame(
        [(1, None, None, None, None, None), (2, None, None, None, 0.0, None), (3, ["a", "b", "a"], None, None, None, None),
         (4, ["zz", "a.0"], None, None, None, None), (5, [], None, None, None, None), (6, None, 20000, None, None, None),
         (7, None, None, 1.5, None, None)],
        "request_id long, customer_ids array<string>, top_n long, margin_rate double, offer_cost double, uplift double")
    out = {r.request_id: r for r in rep.campaign_roi_batch(reqs, recs).collect()}
    r1 = out[1]
    assert (r1.status, r1.customers, r1.expected_retained_revenue, r1.expected_gross_margin, r1.campaign_cost,
            r1.expected_net_value, r1.roi) == ("ok", 2, 100.0, 40.0, 10.0, 30.0, 3.0)
    assert out[2].roi is None and out[2].campaign_cost == 0.0
    assert out[3].customers == 2
    assert [out[i].status for i in (4, 5, 6, 7)] == ["empty_audience", "empty_audience", "invalid", "invalid"]
    assert out[6].customers is None


def test_prediction_lookup_trims_and_flags_unknown(spark):
    scored = spark.createDataFrame([("123", 10.0, 0.3), ("9", -5.0, None)], "customer_id string, clv double, churn_probability double")
    reqs = spark.createDataFrame(
        [(1, 1, " 123 "), (2, 1, "123.0"), (3, 1, ""), (4, 2, None), (5, 2, "9"), (5, 2, "9")],
        "entry_id long, request_id long, customer_id string")
    out = {r.entry_id: r for r in rep.prediction_lookup_batch(reqs, scored).collect()}
    assert len(out) == 5
    assert out[1].found and out[1].customer_id == "123" and out[1].value_at_risk == pytest.approx(3.0)
    assert not out[2].found and out[2].clv is None and not out[3].found and not out[4].found
    assert out[5].value_at_risk == 0.0 and out[5].churn_risk == "High"


def test_recommendations_text_round_trip(spark, tmp_path):
    rows = [("1", 5.0, 0.1, "Low", "Low", "Low_Low", 0.5, ["Call", "It's \"quoted\", with commas"]),
            ("2", 0.0, 0.9, "Low", "High", "Low_High", None, [])]
    recs = spark.createDataFrame(rows, "customer_id string, clv double, churn_probability double, clv_band string, "
                                       "churn_risk string, combined_segment string, priority_score double, "
                                       "recommendations array<string>")
    path = str(tmp_path / "recs")
    rep.write_recommendations_text(recs, path)
    back = {r.customer_id: r for r in rep.read_recommendations_text(spark, path).collect()}
    assert back["1"].recommendations == ["Call", "It's \"quoted\", with commas"]
    assert back["2"].recommendations == [] and back["2"].priority_score is None
    assert back["1"].value_at_risk == pytest.approx(0.5)


def test_text_that_is_not_a_list_becomes_one_item(spark, tmp_path):
    path = tmp_path / "t"
    path.mkdir()
    (path / "part.csv").write_text(
        "customer_id,clv,churn_probability,clv_band,churn_risk,combined_segment,priority_score,recommendations\n"
        "7,1.0,0.5, Low ,High,Low_High,0.2,Send a voucher\n8,1.0,0.5,Low,High,Low_High,0.2,\n"
        "9,1.0,0.5,Low,High,Low_High,0.2,\"['a', 'b']\"\n")
    back = {r.customer_id: r for r in rep.read_recommendations_text(spark, str(path)).collect()}
    assert back["7"].recommendations == ["Send a voucher"] and back["7"].clv_band == "Low"
    assert back["8"].recommendations == []
    assert back["9"].recommendations == ["a", "b"]


def test_hot_value_holding_a_third_of_rows(spark):
    """One value holds a third of all rows: the bucketed path still returns exact ranks and
    percentiles (the value-count table turns the hot value into a single row)."""
    rng = np.random.default_rng(11)
    vals = np.concatenate([np.zeros(1000), rng.normal(50, 20, size=2000).round(2)])
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate(vals)], "k string, v double")
    probs = [0.1, 0.33, 0.5, 0.9]
    got = {r.p: r.q for r in exact_percentiles(df, "v", probs, ranges=16).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)
    ranks = {r.k: r.pct for r in average_rank_pct(df, "k", "v", "pct", ranges=16).collect()}
    for i in (0, 1500, 2999):
        ties = vals == vals[i]
        want = (np.sum(vals < vals[i]) + (ties.sum() + 1) / 2) / len(vals)
        assert ranks[str(i)] == pytest.approx(want, abs=1e-12)


def test_percentiles_of_a_null_group_and_of_no_rows(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 7.0), ("b", None)], "g string, v double")
    got = {r.g: r.q for r in exact_percentiles(df, "v", [0.5], group_cols=["g"]).collect()}
    assert got == {None: 2.0, "a": 7.0}
    assert exact_percentiles(df.limit(0), "v", [0.5]).count() == 0
    ranked = average_rank_pct(df, "g", "v", "pct")
    assert sorted((r.v or 0, r.pct) for r in ranked.collect()) == [(0, None), (1.0, pytest.approx(1 / 3)), (3.0, pytest.approx(2 / 3)), (7.0, 1.0)]


def test_customers_stay_without_default_actions(spark):
    from patronage.operators.decisioning import recommend_actions

    customers = spark.createDataFrame([("1", "Low", "High"), ("2", "Active", "Low")], "customer_id string, clv_band string, churn_risk string")
    playbook = spark.createDataFrame([("Low", "High", 1, "call")], "clv_band string, churn_risk string, action_rank int, action string")
    got = {r.customer_id: r.recommendations for r in recommend_actions(customers, playbook).collect()}
    assert got == {"1": ["call"], "2": []}
