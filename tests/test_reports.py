"""Reports against brute-force computations over the same rows."""

import math

import pytest
from pyspark.sql import functions as F

from cardstar.jobs import gold, monitoring, parsing, reports, silver


def test_approx_distinct_within_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.merchant_id: (r.transactions, r.cards_estimate)
           for r in reports.approx_distinct_cards_per_merchant(spark, folder).collect()}
    rows = parsing.flatten_transactions(spark, folder).where("merchant_id is not null and card_id is not null")
    exact = {r.merchant_id: (r.n, r.d) for r in rows.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("card_id").alias("d")).collect()}
    assert got.keys() == exact.keys()
    for m, (n, d) in exact.items():
        assert got[m][0] == n
        assert abs(got[m][1] - d) <= max(2, 0.1 * d)


def _within_rank(sorted_values, q, value):
    n = len(sorted_values)
    lo = min(max(int(math.floor((q - 0.01) * n)), 0), n - 1)
    hi = min(max(int(math.ceil((q + 0.01) * n)), 0), n - 1)
    return sorted_values[lo] <= value <= sorted_values[hi]


def test_quantiles_within_rank_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.mcc: r for r in reports.approx_amount_quantiles_by_mcc(spark, folder).collect()}
    rows = parsing.flatten_transactions(spark, folder).where("amount is not null").select("mcc", "amount").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.mcc, []).append(r.amount)
    assert got.keys() == groups.keys()
    for mcc, values in groups.items():
        values.sort()
        assert got[mcc].n == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank(values, q, got[mcc][name])


def test_task_duration_quantiles(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.task_key: r for r in monitoring.task_duration_stats(spark, folder).collect()}
    ev = monitoring.task_events(spark, folder).where("period_end_time is not null").collect()
    groups = {}
    for r in ev:
        groups.setdefault(r.task_key, []).append((r.period_end_time - r.period_start_time).total_seconds())
    for key, values in groups.items():
        values.sort()
        assert got[key].attempts == len(values)
        assert abs(got[key].mean_seconds - sum(values) / len(values)) <= 1e-6 * max(1.0, abs(got[key].mean_seconds))
        assert _within_rank(values, 0.5, got[key].p50_seconds) and _within_rank(values, 0.95, got[key].p95_seconds)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_scd2_integrity_and_links_are_clean(spark, data_dir, sub):
    # "odd" holds nulls, repeated rows and repeated keys
    folder = f"{data_dir}/{sub}"
    for r in gold.scd2_integrity_check(spark, folder).collect():
        assert (r.bad_active, r.bad_intervals, r.duplicate_surrogates) == (0, 0, 0)
    for r in gold.fact_link_audit(spark, folder).collect():
        assert r.dangling == 0 and r.wrong_business_key == 0
        assert r.linked + r.null_keys == r.facts


def test_fact_keeps_first_load_of_each_id(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fact = gold.gold_fact_load(spark, folder)
    rows = silver.silver_transactions_validated(spark, folder)
    first = rows.groupBy("transaction_id").agg(F.min("modifiedDate").alias("m"))
    want = rows.join(first, "transaction_id").where("modifiedDate = m").count()
    assert fact.count() == want
    # loads that repeat an id keep every copy of the first load only
    per_id = fact.groupBy("transaction_id").agg(F.countDistinct("modifiedDate").alias("loads"))
    assert per_id.where("loads > 1").count() == 0


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    from cardstar.jobs import landing
    folder = f"{data_dir}/sf0.01"
    jobs = (landing.late_landing_files, monitoring.daily_records_processed, silver.silver_load_all)
    want = [sorted(tuple(r) for r in job(spark, folder).collect()) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [sorted(tuple(r) for r in job(spark, folder).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want
