"""Silver layer: validated transactions, current-state tables and their run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstar.functions.keys import any_differs
from cardstar.jobs.parsing import sql_flatten
from cardstar.operators.conform import conform_cards, conform_transactions
from cardstar.operators.quality import passes_all, rule_metrics
from cardstar.operators.scd1 import latest_per_key
from cardstar.plans.history import Warehouse, per_run_state, record_order
from cardstar.specs import CARDS, SILVER_RULES_BY_TABLE, TRANSACTIONS, TRANSACTIONS_DATA_COLUMNS, USERS, FeedSpec


def silver_transactions_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed transactions whose four ids are present, as appended run by run."""
    return Warehouse(spark, folder).published("transactions_data")


def silver_merchants_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state merchants lifted from transactions: latest attributes per merchant."""
    return Warehouse(spark, folder).published("merchants_data")


def silver_cards_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state cards: latest version of every card, dates parsed."""
    return Warehouse(spark, folder).published("cards_data")


def silver_customers_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state customers: latest version of every customer."""
    return Warehouse(spark, folder).published("customers_data")


def merchant_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant attribute rows of bronze transactions, before the transaction rules."""
    rows = Warehouse(spark, folder).merchant_rows
    return rows.select("merchant_id", "merchant_city", "merchant_state", "zip", "mcc",
                       "modifiedDate", "transaction_date", "transaction_id")


def latest_card_record(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently landed record per card, straight from the landing rows."""
    cards = Warehouse(spark, folder).cards.drop("run_as_of")
    keyed = cards.where(F.col("card_id").isNotNull())
    latest = latest_per_key(keyed, ["card_id"], record_order(CARDS), count_as="records")
    rest = [c for c in CARDS.columns if c != "card_id"]
    return latest.select("card_id", "file_name", "file_modified_at", *rest, "records")


def dedupe_batch_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Optional per-run deduplication: one customer record per key within each run."""
    users = Warehouse(spark, folder).users.where(F.col("customer_id").isNotNull())
    latest = latest_per_key(users, ["run_as_of", "customer_id"], record_order(USERS), count_as="records")
    return latest.select("run_as_of", "customer_id", F.col("file_name").alias("kept_file_name"), "records")


def rule_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows checked and failed per named silver rule, and per table overall (``any``)."""
    wh = Warehouse(spark, folder)
    parts = [
        rule_metrics(conform_transactions(wh.transactions), SILVER_RULES_BY_TABLE["transactions_data"]),
        rule_metrics(wh.transactions, SILVER_RULES_BY_TABLE["merchants_data"]),
        rule_metrics(wh.cards, SILVER_RULES_BY_TABLE["cards_data"]),
        rule_metrics(wh.users, SILVER_RULES_BY_TABLE["customers_data"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "checked", "failed")


def _keyed_run_counts(rows: DataFrame, key: str, table: str) -> DataFrame:
    """Per run: rows read, rows dropped for a null key, keys new to the table and keys
    replaced. A key's first run is found with one grouped min over (key, run) pairs."""
    per_run = rows.groupBy("run_as_of").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col(key).isNull()).alias("rows_dropped"))
    pairs = rows.where(F.col(key).isNotNull()).select(key, "run_as_of").distinct()
    first = pairs.withColumn("_first", F.min("run_as_of").over(Window.partitionBy(key)))
    keys = first.groupBy("run_as_of").agg(
        F.count_if(F.col("run_as_of") == F.col("_first")).alias("new_keys"),
        F.count_if(F.col("run_as_of") > F.col("_first")).alias("replaced_keys"))
    return (per_run.join(keys, "run_as_of", "left")
            .select(F.lit(table).alias("table_name"), "run_as_of", "rows_in", "rows_dropped",
                    F.coalesce("new_keys", F.lit(0)).alias("new_keys"),
                    F.coalesce("replaced_keys", F.lit(0)).alias("replaced_keys")))


def silver_load_all(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four silver tables from one staging copy of the transactions; per table and run: rows read,
    dropped by rules, new and replaced keys."""
    wh = Warehouse(spark, folder)
    wh.stage()
    for table in ("transactions_data", "merchants_data", "cards_data", "customers_data"):
        wh.published(table)
    txn = conform_transactions(wh.transactions)
    rules = SILVER_RULES_BY_TABLE["transactions_data"]
    facts = (txn.groupBy(F.col("modifiedDate").alias("run_as_of"))
             .agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(~passes_all(rules)).alias("rows_dropped"))
             .select(F.lit("transactions_data").alias("table_name"), "run_as_of", "rows_in", "rows_dropped",
                     (F.col("rows_in") - F.col("rows_dropped")).alias("new_keys"),
                     F.lit(0).cast("bigint").alias("replaced_keys")))
    return (facts
            .unionByName(_keyed_run_counts(wh.transactions, "merchant_id", "merchants_data"))
            .unionByName(_keyed_run_counts(wh.cards, "card_id", "cards_data"))
            .unionByName(_keyed_run_counts(wh.users, "customer_id", "customers_data")))


def _change_summary(rows: DataFrame, spec: FeedSpec, convert=None) -> DataFrame:
    keyed = rows.where(F.col(spec.key).isNotNull())
    counts = keyed.groupBy("run_as_of").agg(F.count(F.lit(1)).alias("records"),
                                            F.count_distinct(spec.key).alias("_keys"))
    winners = per_run_state(rows, spec)
    if convert is not None:
        winners = convert(winners)
    compare = [c for c in winners.columns if c not in (spec.key, "modifiedDate")]
    w = Window.partitionBy(spec.key).orderBy("modifiedDate")
    first = F.lag("modifiedDate").over(w).isNull()
    changed = any_differs((F.col(c), F.lag(F.col(c)).over(w)) for c in compare)
    status = winners.select(F.col("modifiedDate").alias("run_as_of"),
                            F.when(first, "new").when(changed, "changed").otherwise("unchanged").alias("s"))
    by_run = status.groupBy("run_as_of").agg(
        F.count_if(F.col("s") == "new").alias("new_keys"),
        F.count_if(F.col("s") == "changed").alias("changed_keys"),
        F.count_if(F.col("s") == "unchanged").alias("unchanged_keys"))
    return (counts.join(by_run, "run_as_of")
            .select(F.lit(spec.source).alias("source"), "run_as_of", "records",
                    (F.col("records") - F.col("_keys")).alias("extra_records"),
                    "new_keys", "changed_keys", "unchanged_keys"))


def batch_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and source: records, repeats, and new, changed and unchanged keys
    against the current-state table as it stood before the run."""
    wh = Warehouse(spark, folder)
    return _change_summary(wh.users, USERS).unionByName(_change_summary(wh.cards, CARDS, conform_cards))


def newest_transactions(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """Silver rows whose id is among the ``n`` greatest distinct ids (a top-k report)."""
    rows = Warehouse(spark, folder).transactions_data
    top = rows.select("transaction_id").distinct().orderBy(F.desc("transaction_id")).limit(n)
    return rows.join(F.broadcast(top), "transaction_id", "left_semi").select(*TRANSACTIONS_DATA_COLUMNS)


# Expected-result SQL (DuckDB dialect) for the current-state tables, used to test the jobs.
def run_stamp_sql(ts: str) -> str:
    return (f"greatest(date_trunc('day', {ts} - INTERVAL 6 HOUR - INTERVAL 1 MICROSECOND) + INTERVAL 30 HOUR, "
            "TIMESTAMPTZ '2024-03-01 06:00:00+00')")


def _latest_sql(flat_sql: str, spec: FeedSpec) -> str:
    order = ", ".join(["run_as_of DESC"] + [f"{c} DESC NULLS LAST" for c in record_order(spec)])
    cols = ", ".join(spec.columns)
    return (f"WITH flat AS (SELECT *, {run_stamp_sql('file_modified_at')} AS run_as_of FROM ({flat_sql}) f)\n"
            f"SELECT {cols}, modifiedDate FROM (SELECT {cols}, run_as_of AS modifiedDate, "
            f"row_number() OVER (PARTITION BY {spec.key} ORDER BY {order}) AS rn "
            f"FROM flat WHERE {spec.key} IS NOT NULL) t WHERE rn = 1")


def _sql_flatten(spec: FeedSpec) -> str:
    return sql_flatten(spec)


SILVER_CUSTOMERS_SCD1_SQL = _latest_sql(_sql_flatten(USERS), USERS)

SILVER_TRANSACTIONS_VALIDATED_SQL = (
    "SELECT transaction_id, transaction_date, amount, client_id AS customer_id, card_id, use_chip, merchant_id, "
    f"{run_stamp_sql('file_modified_at')} AS modifiedDate FROM ("
    + _sql_flatten(TRANSACTIONS).replace("transaction.", '"transaction".') + ") f "
    "WHERE transaction_id IS NOT NULL AND client_id IS NOT NULL AND card_id IS NOT NULL "
    "AND merchant_id IS NOT NULL")


def _flat_stamped_sql(spec: FeedSpec) -> str:
    flat = sql_flatten(spec)
    if spec is TRANSACTIONS:
        flat = flat.replace("transaction.", '"transaction".')
    return f"SELECT *, {run_stamp_sql('file_modified_at')} AS run_as_of FROM ({flat}) f"


def _month_year_text_sql(col: str) -> str:
    t = f"trim({col})"
    pat = "'^([0-9]{1,2})/([0-9]{4}|[0-9]{2})$'"
    m = f"TRY_CAST(regexp_extract({t}, {pat}, 1) AS INTEGER)"
    y = f"regexp_extract({t}, {pat}, 2)"
    year = (f"CASE WHEN length({y}) = 4 THEN TRY_CAST({y} AS INTEGER) WHEN TRY_CAST({y} AS INTEGER) >= 69 "
            f"THEN TRY_CAST({y} AS INTEGER) + 1900 ELSE TRY_CAST({y} AS INTEGER) + 2000 END")
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/([0-9]{{4}}|[0-9]{{2}})') AND {m} BETWEEN 1 AND 12 "
            f"THEN make_date({year}, {m}, 1) END")


def _cards_current_sql() -> str:
    order = ", ".join(["run_as_of DESC"] + [f"{c} DESC NULLS LAST" for c in record_order(CARDS)])
    cols = [(_month_year_text_sql(c) + f" AS {c}") if c in ("expires", "acct_open_date") else c
            for c in CARDS.columns]
    return (f"WITH flat AS ({_flat_stamped_sql(CARDS)}) SELECT {', '.join(cols)}, modifiedDate FROM ("
            f"SELECT *, run_as_of AS modifiedDate, row_number() OVER (PARTITION BY card_id ORDER BY {order}) AS rn "
            f"FROM flat WHERE card_id IS NOT NULL) t WHERE rn = 1")


SILVER_CARDS_SCD1_SQL = _cards_current_sql()

SILVER_MERCHANTS_SCD1_SQL = (
    f"WITH flat AS ({_flat_stamped_sql(TRANSACTIONS)}) "
    "SELECT merchant_id, merchant_city, merchant_state, zip, mcc, run_as_of AS modifiedDate FROM ("
    "SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY run_as_of DESC, "
    "transaction_date DESC NULLS LAST, transaction_id DESC NULLS LAST, file_modified_at DESC, file_name DESC, "
    "merchant_city DESC NULLS LAST, merchant_state DESC NULLS LAST, zip DESC NULLS LAST, mcc DESC NULLS LAST) AS rn "
    "FROM flat WHERE merchant_id IS NOT NULL) t WHERE rn = 1")

MERCHANT_CHANGE_FEED_SQL = (
    f"SELECT merchant_id, merchant_city, merchant_state, zip, mcc, run_as_of AS modifiedDate, transaction_date, "
    f"transaction_id FROM ({_flat_stamped_sql(TRANSACTIONS)}) f WHERE merchant_id IS NOT NULL")

NEWEST_TRANSACTIONS_SQL = (
    f"WITH s AS ({SILVER_TRANSACTIONS_VALIDATED_SQL}) SELECT * FROM s WHERE transaction_id IN ("
    "SELECT DISTINCT transaction_id FROM s ORDER BY transaction_id DESC LIMIT 200)")

RULE_VIOLATION_COUNTS_SQL = (
    f"WITH t AS ({_flat_stamped_sql(TRANSACTIONS)}), c AS ({_flat_stamped_sql(CARDS)}), "
    f"u AS ({_flat_stamped_sql(USERS)}) "
    "SELECT 'transactions_data' AS table_name, r AS rule, count(*) AS checked, count(*) FILTER (WHERE f) AS failed "
    "FROM (SELECT unnest(['rule_1', 'rule_2', 'rule_3', 'rule_4', 'any']) AS r, "
    "unnest([transaction_id IS NULL, client_id IS NULL, card_id IS NULL, merchant_id IS NULL, "
    "transaction_id IS NULL OR client_id IS NULL OR card_id IS NULL OR merchant_id IS NULL]) AS f FROM t) x "
    "GROUP BY r "
    "UNION ALL SELECT 'merchants_data', r, count(*), count(*) FILTER (WHERE merchant_id IS NULL) FROM t, "
    "(SELECT unnest(['merchant_id', 'any']) AS r) GROUP BY r "
    "UNION ALL SELECT 'cards_data', r, count(*), count(*) FILTER (WHERE card_id IS NULL) FROM c, "
    "(SELECT unnest(['card_id', 'any']) AS r) GROUP BY r "
    "UNION ALL SELECT 'customers_data', r, count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM u, "
    "(SELECT unnest(['customer_id', 'any']) AS r) GROUP BY r")

LATEST_CARD_RECORD_SQL = (
    f"WITH flat AS (SELECT * FROM ({_flat_stamped_sql(CARDS)}) q WHERE card_id IS NOT NULL), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in record_order(CARDS))
    + ") AS rn, count(*) OVER (PARTITION BY card_id) AS records FROM flat) "
    "SELECT card_id, file_name, file_modified_at, "
    + ", ".join(c for c in CARDS.columns if c != "card_id")
    + ", records FROM ranked WHERE rn = 1")

DEDUPE_BATCH_BY_KEY_SQL = (
    f"WITH flat AS (SELECT * FROM ({_flat_stamped_sql(USERS)}) q WHERE customer_id IS NOT NULL), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY run_as_of, customer_id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in record_order(USERS))
    + ") AS rn, count(*) OVER (PARTITION BY run_as_of, customer_id) AS records FROM flat) "
    "SELECT run_as_of, customer_id, file_name AS kept_file_name, records FROM ranked WHERE rn = 1")
