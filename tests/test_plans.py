"""Physical plans: no cartesian products or Python UDFs, partial limits before shuffles."""

import pytest

from cardstar.jobs import gold, landing, monitoring, parsing, reports, silver
from cardstar.operators.scd1 import latest_per_key

JOBS = [parsing.flatten_transactions, parsing.parse_id_text, parsing.unparseable_field_report,
        silver.silver_load_all, silver.silver_merchants_scd1, silver.batch_change_summary,
        gold.gold_dim_customers_scd2, gold.gold_dimensions_load, gold.dimension_change_detect,
        gold.gold_fact_load, gold.star_transactions, gold.fact_fill_keys, gold.fact_link_audit,
        gold.scd2_integrity_check, reports.monthly_spend_by_card_brand, reports.dark_web_card_exposure,
        reports.duplicate_transaction_ids, reports.amount_outliers_per_card, reports.error_reason_counts,
        landing.daily_landing_volume, monitoring.run_outcomes]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_latest_per_key_limits_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS k", "id AS v")
    plan = _plan(latest_per_key(df, ["k"], ["v"]))
    exchange = plan.index("Exchange")
    assert "WindowGroupLimit" in plan[exchange:], plan
