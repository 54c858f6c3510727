"""Spark jobs against expected-result SQL run by DuckDB over the same Parquet tables."""

import math

import duckdb
import pytest

from cardstar.jobs import gold, landing, monitoring, parsing, reports, silver

CASES = [
    ("flatten_users", parsing.flatten_users, parsing.FLATTEN_USERS_SQL),
    ("flatten_cards", parsing.flatten_cards, parsing.FLATTEN_CARDS_SQL),
    ("flatten_transactions", parsing.flatten_transactions, parsing.FLATTEN_TRANSACTIONS_SQL),
    ("parse_id_text", parsing.parse_id_text, parsing.PARSE_ID_TEXT_SQL),
    ("parse_card_flags", parsing.parse_card_flags, parsing.PARSE_CARD_FLAGS_SQL),
    ("parse_money_text", parsing.parse_money_text, parsing.PARSE_MONEY_TEXT_SQL),
    ("silver_customers_scd1", silver.silver_customers_scd1, silver.SILVER_CUSTOMERS_SCD1_SQL),
    ("silver_transactions_validated", silver.silver_transactions_validated,
     silver.SILVER_TRANSACTIONS_VALIDATED_SQL),
    ("empty_landed_files", landing.empty_landed_files, landing.EMPTY_LANDED_FILES_SQL),
    ("late_landing_files", landing.late_landing_files, landing.LATE_LANDING_FILES_SQL),
    ("daily_landing_volume", landing.daily_landing_volume, landing.DAILY_LANDING_VOLUME_SQL),
    ("recent_task_runs", monitoring.recent_task_runs, monitoring.RECENT_TASK_RUNS_SQL),
    ("failed_task_summary", monitoring.failed_task_summary, monitoring.FAILED_TASK_SUMMARY_SQL),
    ("daily_records_processed", monitoring.daily_records_processed, monitoring.DAILY_RECORDS_PROCESSED_SQL),
    ("compute_usage", monitoring.compute_usage, monitoring.COMPUTE_USAGE_SQL),
    ("run_outcomes", monitoring.run_outcomes, monitoring.RUN_OUTCOMES_SQL),
    ("stale_tables", monitoring.stale_tables, monitoring.STALE_TABLES_SQL),
    ("gold_dim_customers_scd2", gold.gold_dim_customers_scd2, gold.DIM_CUSTOMERS_SQL),
    ("gold_dim_cards_scd2", gold.gold_dim_cards_scd2, gold.DIM_CARDS_SQL),
    ("gold_dim_merchants_scd2", gold.gold_dim_merchants_scd2, gold.DIM_MERCHANTS_SQL),
    ("gold_fact_load", gold.gold_fact_load, gold.GOLD_FACT_LOAD_SQL),
    ("silver_cards_scd1", silver.silver_cards_scd1, silver.SILVER_CARDS_SCD1_SQL),
    ("silver_merchants_scd1", silver.silver_merchants_scd1, silver.SILVER_MERCHANTS_SCD1_SQL),
    ("merchant_change_feed", silver.merchant_change_feed, silver.MERCHANT_CHANGE_FEED_SQL),
    ("newest_transactions", silver.newest_transactions, silver.NEWEST_TRANSACTIONS_SQL),
    ("customer_spend_summary", reports.customer_spend_summary, reports.CUSTOMER_SPEND_SUMMARY_SQL),
    ("monthly_active_cards", reports.monthly_active_cards, reports.MONTHLY_ACTIVE_CARDS_SQL),
    ("refunds_by_merchant", reports.refunds_by_merchant, reports.REFUNDS_BY_MERCHANT_SQL),
    ("amount_outliers_per_card", reports.amount_outliers_per_card, reports.AMOUNT_OUTLIERS_PER_CARD_SQL),
    ("orphan_transactions", reports.orphan_transactions, reports.ORPHAN_TRANSACTIONS_SQL),
    ("card_holder_mismatch", reports.card_holder_mismatch, reports.CARD_HOLDER_MISMATCH_SQL),
    ("gender_spelling_report", reports.gender_spelling_report, reports.GENDER_SPELLING_REPORT_SQL),
    ("chip_usage_mix", reports.chip_usage_mix, reports.CHIP_USAGE_MIX_SQL),
    ("rule_violation_counts", silver.rule_violation_counts, silver.RULE_VIOLATION_COUNTS_SQL),
    ("latest_card_record", silver.latest_card_record, silver.LATEST_CARD_RECORD_SQL),
    ("dedupe_batch_by_key", silver.dedupe_batch_by_key, silver.DEDUPE_BATCH_BY_KEY_SQL),
    ("duplicate_transaction_ids", reports.duplicate_transaction_ids, reports.DUPLICATE_TRANSACTION_IDS_SQL),
    ("error_reason_counts", reports.error_reason_counts, reports.ERROR_REASON_COUNTS_SQL),
    ("top_merchants_by_spend", reports.top_merchants_by_spend, reports.TOP_MERCHANTS_BY_SPEND_SQL),
    ("customer_debt_and_spend", reports.customer_debt_and_spend, reports.CUSTOMER_DEBT_AND_SPEND_SQL),
    ("star_transactions", gold.star_transactions, gold.STAR_TRANSACTIONS_SQL),
    ("customers_as_of", gold.customers_as_of, gold.CUSTOMERS_AS_OF_SQL),
    ("active_dimension_keys", gold.active_dimension_keys, gold.ACTIVE_DIMENSION_KEYS_SQL),
    ("customer_change_history", gold.customer_change_history, gold.CUSTOMER_CHANGE_HISTORY_SQL),
    ("cards_without_customer", gold.cards_without_customer, gold.CARDS_WITHOUT_CUSTOMER_SQL),
    ("monthly_spend_by_card_brand", reports.monthly_spend_by_card_brand, reports.MONTHLY_SPEND_BY_CARD_BRAND_SQL),
    ("spend_by_merchant_category", reports.spend_by_merchant_category, reports.SPEND_BY_MERCHANT_CATEGORY_SQL),
    ("merchant_spend_by_state", reports.merchant_spend_by_state, reports.MERCHANT_SPEND_BY_STATE_SQL),
    ("spend_by_credit_band_at_load", reports.spend_by_credit_band_at_load,
     reports.SPEND_BY_CREDIT_BAND_AT_LOAD_SQL),
]

TABLES = ("user_feed", "card_feed", "txn_feed", "feed_files", "task_runs")


def _norm(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(got, want):
    if len(got) != len(want):
        return False
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_dir):
    # "odd" is a small copy of the tables with nulls, repeated rows and repeated keys
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    folder = f"{data_dir}/{request.param}"
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, duck, name, job, sql):
    con, folder = duck
    got = job(spark, folder)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert [c.lower() for c in cols] == [c.lower() for c in got.columns]
    got_rows, want_rows = _rows(got.collect()), _rows(want)
    assert _same(got_rows, want_rows), (got_rows[:3], want_rows[:3])
