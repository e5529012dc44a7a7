"""Plan properties: work stays JVM-side and scans read only the columns a job needs."""

import re

import pytest

from patronage.plans import customers, decisions, forecasts, profiling, reports, segments

JOBS = (
    profiling.describe_numeric, profiling.customers_by_country, customers.rfm_features, customers.snapshot_features,
    customers.purchase_summary, segments.rfm_quartile_scores, forecasts.scored_customers,
    forecasts.churn_score_evaluation, decisions.action_plan, reports.segment_summary, reports.campaign_roi_batch,
    reports.prediction_lookup_batch,
)


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")  # or long column lists are cut
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_in_plans(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(customers.rfm_features(spark, tiny_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("description" not in s and "country" not in s for s in schemas)
    raw = _plan(profiling.null_profile(spark, tiny_dir))
    assert "loaded_at" in raw  # the null profile does need every column


def test_results_do_not_depend_on_the_session_time_zone(spark, tiny_dir):
    """Zone-less timestamps: writing, reading back and day arithmetic give the same rows in a
    zone with daylight saving as in UTC."""
    from tests.compare import assert_same

    from patronage.plans import models, streams

    jobs = {
        customers.monthly_feature_snapshots: customers.MONTHLY_FEATURE_SNAPSHOTS_SQL,
        streams.streaming_daily_revenue: streams.STREAMING_DAILY_REVENUE_SQL,
        streams.incremental_customer_rfm_upsert: streams.INCREMENTAL_CUSTOMER_RFM_UPSERT_SQL,
        models.model_promotion_review: models.MODEL_PROMOTION_REVIEW_SQL,
    }
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for job, sql in jobs.items():
            assert_same(job(spark, tiny_dir), sql, tiny_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
