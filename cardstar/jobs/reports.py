"""Business reports over the star schema and the silver tables.

Spend is reported by the attributes a dimension version had when each transaction
loaded (through the surrogate keys), not by today's values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstar.functions.keys import differs
from cardstar.jobs import silver as silver_jobs
from cardstar.jobs.gold import DIM_CUSTOMERS_SQL, DIM_MERCHANTS_SQL, GOLD_FACT_LOAD_SQL, STAR_TRANSACTIONS_SQL
from cardstar.jobs.parsing import FLATTEN_TRANSACTIONS_SQL
from cardstar.operators.scd1 import latest_per_key
from cardstar.plans.history import MERCHANT_ORDER, Warehouse
from cardstar.specs import Schedule


def _month(col: str) -> F.Column:
    return F.to_date(F.date_trunc("month", F.col(col)))


def _spend() -> F.Column:
    return F.coalesce(F.sum("amount"), F.lit(0.0))


def monthly_spend_by_card_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend by the card brand recorded at load time."""
    star = Warehouse(spark, folder).star_transactions
    return star.groupBy(_month("transaction_date").alias("month"), "card_brand").agg(
        F.count(F.lit(1)).alias("transactions"), _spend().alias("spend"),
        F.count_if(F.col("amount") < 0).alias("refunds"))


def spend_by_merchant_category(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, ticket size and reach per merchant category code at load time."""
    star = Warehouse(spark, folder).star_transactions
    return star.groupBy("mcc").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("spend"),
        F.avg("amount").alias("avg_amount"), F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("merchant_id").alias("merchants"))


def merchant_spend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per merchant state and city at load time; cities compared trimmed and
    upper-cased, so online merchants group under 'ONLINE'."""
    star = Warehouse(spark, folder).star_transactions
    return star.groupBy("merchant_state", F.upper(F.trim("merchant_city")).alias("city_key")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("spend"),
        F.count_distinct("merchant_id").alias("merchants"))


def top_merchants_by_spend(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` merchants with the highest total spend (a top-k report)."""
    wh = Warehouse(spark, folder)
    totals = wh.facts.groupBy("merchant_id").agg(
        _spend().alias("spend"), F.count(F.lit(1)).alias("transactions"))
    top = totals.orderBy(F.desc("spend"), F.asc("merchant_id")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(F.desc("spend"), F.asc("merchant_id"))))
    active = wh.dim_merchants.where("is_active").select("merchant_id", "merchant_city")
    return (ranked.join(active, "merchant_id", "left")
            .select(F.col("rank").cast("int"), "merchant_id", "spend", "transactions", "merchant_city"))


def _band(col: str) -> F.Column:
    return (F.floor(F.col(col) / 50) * 50).cast("int")


def spend_by_credit_band_at_load(spark: SparkSession, folder: str) -> DataFrame:
    """Spend by the credit-score band (multiples of 50) each customer had at load time,
    and how many rows fall in a different band today."""
    wh = Warehouse(spark, folder)
    now = wh.dim_customers.where("is_active").select("customer_id", _band("credit_score").alias("_now"))
    star = wh.star_transactions.withColumn("band", _band("credit_score")).join(now, "customer_id", "left")
    return star.groupBy("band").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").alias("spend"),
        F.count_if(differs(F.col("band"), F.col("_now"))).alias("current_band_differs"))


def dark_web_card_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Cards flagged on the dark web now, when the flag's latest unbroken run began,
    and the spend loaded on them since."""
    wh = Warehouse(spark, folder)
    w = Window.partitionBy("card_id").orderBy("start_date")
    flag = F.coalesce(F.col("card_on_dark_web"), F.lit(False))
    marked = wh.dim_cards.select(
        "card_id", "client_id", "is_active", "start_date", flag.alias("_flag"),
        F.sum((~flag).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_breaks"))
    flagged = marked.where(F.col("is_active") & F.col("_flag")).select("card_id", "client_id", "_breaks")
    since = (marked.join(flagged.select("card_id", F.col("_breaks").alias("_b")), "card_id")
             .where((F.col("_breaks") == F.col("_b")) & F.col("_flag"))
             .groupBy("card_id").agg(F.min("start_date").alias("flagged_since")))
    cards = flagged.join(since, "card_id").select("card_id", "client_id", "flagged_since")
    fact = wh.facts.select("card_id", "modifiedDate", "amount")
    joined = cards.join(fact, (cards["card_id"] == fact["card_id"])
                        & (fact["modifiedDate"] >= cards["flagged_since"]), "left")
    return joined.groupBy(cards["card_id"], "client_id", "flagged_since").agg(
        F.count(fact["card_id"]).alias("txns_after"), _spend().alias("spend_after"))


def error_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each transaction error reason by how the card was used."""
    rows = Warehouse(spark, folder).transactions
    per_chip = rows.groupBy("use_chip").agg(F.count(F.lit(1)).alias("_all"))
    reasons = F.array_distinct(F.filter(F.transform(F.split("errors", ","), lambda x: F.trim(x)),
                                        lambda x: x != ""))
    exploded = rows.where(F.col("errors").isNotNull()).select(
        "use_chip", "card_id", F.explode(reasons).alias("reason"))
    counts = exploded.groupBy("reason", "use_chip").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("card_id").alias("cards"))
    return (counts.join(per_chip, counts["use_chip"].eqNullSafe(per_chip["use_chip"]))
            .select("reason", counts["use_chip"], "transactions", "cards",
                    (F.col("transactions") / F.col("_all")).alias("share")))


def chip_usage_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of swipe, chip and online use across validated transactions."""
    rows = Warehouse(spark, folder).transactions_data
    counts = rows.groupBy(_month("transaction_date").alias("month"), "use_chip").agg(
        F.count(F.lit(1)).alias("transactions"))
    total = F.sum("transactions").over(Window.partitionBy("month"))
    return counts.select("month", "use_chip", "transactions", (F.col("transactions") / total).alias("share"))


def customer_debt_and_spend(spark: SparkSession, folder: str,
                            start: dt.datetime = dt.datetime(2024, 1, 30),
                            end: dt.datetime = dt.datetime(2024, 4, 29)) -> DataFrame:
    """Each current customer's debt-to-income ratio next to spend in a date window."""
    wh = Warehouse(spark, folder)
    recent = (wh.facts
              .where((F.col("transaction_date") >= F.to_timestamp(F.lit(start.isoformat(" "))))
                     & (F.col("transaction_date") < F.to_timestamp(F.lit(end.isoformat(" ")))))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions_90d"),
                                          F.sum("amount").alias("_spend")))
    ratio = F.when(F.col("yearly_income") != 0, F.col("total_debt") / F.col("yearly_income"))
    return (wh.customers_data.select("customer_id", ratio.alias("debt_to_income"))
            .join(recent, "customer_id", "left")
            .select("customer_id", "debt_to_income",
                    F.coalesce("transactions_90d", F.lit(0)).alias("transactions_90d"),
                    F.coalesce("_spend", F.lit(0.0)).alias("spend_90d")))


def refunds_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Refund counts, totals and share of transactions per merchant with refunds."""
    fact = Warehouse(spark, folder).facts
    agg = fact.groupBy("merchant_id").agg(
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("refund_total"),
        F.count(F.lit(1)).alias("transactions"))
    return (agg.where(F.col("refunds") > 0)
            .withColumn("refund_share", F.col("refunds") / F.col("transactions")))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Validated transactions whose customer or card never reached the current tables."""
    wh = Warehouse(spark, folder)
    customers = wh.customers_data.select(F.col("customer_id").alias("_c"), F.lit(True).alias("_has_c"))
    cards = wh.cards_data.select(F.col("card_id").alias("_k"), F.lit(True).alias("_has_k"))
    j = (wh.transactions_data
         .join(customers, F.col("customer_id") == F.col("_c"), "left")
         .join(cards, F.col("card_id") == F.col("_k"), "left"))
    return (j.where(F.col("_has_c").isNull() | F.col("_has_k").isNull())
            .select("transaction_id", "customer_id", "card_id", "modifiedDate",
                    F.col("_has_c").isNull().alias("missing_customer"),
                    F.col("_has_k").isNull().alias("missing_card")))


def card_holder_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose customer is not the holder of the card, by the current cards."""
    wh = Warehouse(spark, folder)
    cards = wh.cards_data.select(F.col("card_id").alias("_k"), F.col("client_id").alias("card_holder"))
    j = wh.transactions_data.join(cards, F.col("card_id") == F.col("_k"), "inner")
    return (j.where(differs(F.col("card_holder"), F.col("customer_id")))
            .select("transaction_id", "card_id", "customer_id", "card_holder", "amount"))


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids sent more than once, and whether the copies agree."""
    rows = Warehouse(spark, folder).transactions.drop("run_as_of")
    content = [c for c in rows.columns if c not in ("file_name", "file_modified_at")]
    # Most ids are sent once; only the others are compared.
    repeated = (rows.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").count()
                .where("count > 1").select("transaction_id"))
    return (rows.join(repeated, "transaction_id", "left_semi").groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_name").alias("files"),
        F.count_distinct("amount").alias("amounts"),
        F.min("file_modified_at").alias("first_landed"), F.max("file_modified_at").alias("last_landed"),
        F.count_distinct(F.struct(*content)).alias("_distinct"))
        .select("transaction_id", "rows", "files", "amounts", "first_landed", "last_landed",
                (F.col("rows") - F.col("_distinct")).alias("exact_repeats")))


def merchant_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants sent with different attributes within one run, and the city kept."""
    wh = Warehouse(spark, folder)
    rows = wh.merchant_rows
    variants = (rows.select("modifiedDate", "merchant_id", "merchant_city", "merchant_state", "zip", "mcc")
                .distinct().groupBy("modifiedDate", "merchant_id").agg(F.count(F.lit(1)).alias("variants")))
    sizes = rows.groupBy("modifiedDate", "merchant_id").agg(F.count(F.lit(1)).alias("rows"))
    kept = latest_per_key(rows, ["modifiedDate", "merchant_id"], list(MERCHANT_ORDER)).select(
        "modifiedDate", "merchant_id", F.col("merchant_city").alias("kept_city"))
    return (variants.where(F.col("variants") > 1)
            .join(sizes, ["modifiedDate", "merchant_id"]).join(kept, ["modifiedDate", "merchant_id"])
            .select(F.col("modifiedDate").alias("run_as_of"), "merchant_id", "variants", "rows", "kept_city"))


def late_transactions(spark: SparkSession, folder: str, schedule: Schedule = Schedule()) -> DataFrame:
    """Per run after the first: rows, rows dated before the day before landing, and the
    largest lag in whole days."""
    rows = Warehouse(spark, folder, schedule).transactions
    first = F.to_timestamp(F.lit(schedule.first_run))
    rows = rows.where((F.col("run_as_of") > first) & F.col("transaction_date").isNotNull())
    cutoff = F.to_timestamp(F.date_sub(F.to_date("file_modified_at"), 1))
    late = F.col("transaction_date") < cutoff
    lag_days = F.floor((F.unix_micros("file_modified_at") - F.unix_micros("transaction_date"))
                       / F.lit(86_400_000_000))
    out = rows.groupBy("run_as_of").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lag_days)).cast("int").alias("max_lag_days"))
    return out.where(F.col("late_rows") > 0)


def customer_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime spend, first and last purchase, active months and cards per customer."""
    fact = Warehouse(spark, folder).facts
    return fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), _spend().alias("spend"),
        F.min("transaction_date").alias("first_purchase"), F.max("transaction_date").alias("last_purchase"),
        F.count_distinct(_month("transaction_date")).alias("active_months"),
        F.count_distinct("card_id").alias("cards"))


def monthly_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct cards, customers and merchants per month."""
    fact = Warehouse(spark, folder).facts.where(F.col("transaction_date").isNotNull())
    return fact.groupBy(_month("transaction_date").alias("month")).agg(
        F.count_distinct("card_id").alias("cards"), F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("merchant_id").alias("merchants"), F.count(F.lit(1)).alias("transactions"))


def amount_outliers_per_card(spark: SparkSession, folder: str, min_rows: int = 10,
                             z_limit: float = 4.0) -> DataFrame:
    """Transactions more than ``z_limit`` population standard deviations above their
    card's mean, for cards with at least ``min_rows`` amounts."""
    fact = Warehouse(spark, folder).facts.where(F.col("amount").isNotNull())
    stats = fact.groupBy("card_id").agg(F.count(F.lit(1)).alias("_n"), F.avg("amount").alias("card_mean"),
                                        F.stddev_pop("amount").alias("card_std"))
    stats = stats.where((F.col("_n") >= min_rows) & (F.col("card_std") > 0))
    j = fact.join(stats, "card_id")
    return (j.where(F.col("amount") > F.col("card_mean") + z_limit * F.col("card_std"))
            .select("transaction_id", "card_id", "amount", "card_mean", "card_std",
                    ((F.col("amount") - F.col("card_mean")) / F.col("card_std")).alias("z")))


def gender_spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gender spellings of current customers and how they group, trimmed and upper-cased."""
    customers = Warehouse(spark, folder).customers_data
    return customers.groupBy("gender").agg(F.count(F.lit(1)).alias("customers")).select(
        "gender", F.upper(F.trim("gender")).alias("normalized"), "customers")


def approx_distinct_cards_per_merchant(spark: SparkSession, folder: str, rsd: float = 0.03) -> DataFrame:
    """Exact transactions and a HyperLogLog++ estimate of distinct cards per merchant.

    The sketch merges partially on the map side, so the hot merchant costs one small
    register array per task instead of a set of its cards.
    """
    rows = Warehouse(spark, folder).transactions.where(
        F.col("merchant_id").isNotNull() & F.col("card_id").isNotNull())
    return rows.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("card_id", rsd).alias("cards_estimate"))


def approx_amount_quantiles_by_mcc(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile amount per mcc."""
    rows = Warehouse(spark, folder).transactions.where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("mcc").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "mcc", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# Expected-result SQL (DuckDB dialect) for reports over the fact and current-state tables,
# built on the expected-result SQL of those tables; used to test the jobs.
def _with_fact(body: str) -> str:
    return f"WITH fact AS ({GOLD_FACT_LOAD_SQL}) {body}"


CUSTOMER_SPEND_SUMMARY_SQL = _with_fact(
    "SELECT customer_id, count(*) AS transactions, coalesce(sum(amount), 0.0) AS spend, "
    "min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase, "
    "count(DISTINCT date_trunc('month', transaction_date)) AS active_months, count(DISTINCT card_id) AS cards "
    "FROM fact GROUP BY customer_id")

MONTHLY_ACTIVE_CARDS_SQL = _with_fact(
    "SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(DISTINCT card_id) AS cards, "
    "count(DISTINCT customer_id) AS customers, count(DISTINCT merchant_id) AS merchants, count(*) AS transactions "
    "FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1")

REFUNDS_BY_MERCHANT_SQL = _with_fact(
    "SELECT merchant_id, count(*) FILTER (WHERE amount < 0) AS refunds, sum(amount) FILTER (WHERE amount < 0) "
    "AS refund_total, count(*) AS transactions, count(*) FILTER (WHERE amount < 0) / count(*) AS refund_share "
    "FROM fact GROUP BY merchant_id HAVING count(*) FILTER (WHERE amount < 0) > 0")

AMOUNT_OUTLIERS_PER_CARD_SQL = _with_fact(
    "SELECT f.transaction_id, f.card_id, f.amount, s.m AS card_mean, s.sd AS card_std, "
    "(f.amount - s.m) / s.sd AS z FROM fact f JOIN (SELECT card_id, avg(amount) AS m, stddev_pop(amount) AS sd "
    "FROM fact WHERE amount IS NOT NULL GROUP BY card_id HAVING count(*) >= 10) s ON s.card_id = f.card_id "
    "WHERE f.amount IS NOT NULL AND s.sd > 0 AND f.amount > s.m + 4 * s.sd")

ORPHAN_TRANSACTIONS_SQL = (
    f"WITH s AS ({silver_jobs.SILVER_TRANSACTIONS_VALIDATED_SQL}), "
    f"c AS ({silver_jobs.SILVER_CUSTOMERS_SCD1_SQL}), k AS ({silver_jobs.SILVER_CARDS_SCD1_SQL}) "
    "SELECT s.transaction_id, s.customer_id, s.card_id, s.modifiedDate, "
    "s.customer_id NOT IN (SELECT customer_id FROM c) AS missing_customer, "
    "s.card_id NOT IN (SELECT card_id FROM k) AS missing_card FROM s "
    "WHERE s.customer_id NOT IN (SELECT customer_id FROM c) OR s.card_id NOT IN (SELECT card_id FROM k)")

CARD_HOLDER_MISMATCH_SQL = (
    f"WITH s AS ({silver_jobs.SILVER_TRANSACTIONS_VALIDATED_SQL}), k AS ({silver_jobs.SILVER_CARDS_SCD1_SQL}) "
    "SELECT s.transaction_id, s.card_id, s.customer_id, k.client_id AS card_holder, s.amount "
    "FROM s JOIN k ON k.card_id = s.card_id WHERE k.client_id IS DISTINCT FROM s.customer_id")

GENDER_SPELLING_REPORT_SQL = (
    f"SELECT gender, upper(trim(gender)) AS normalized, count(*) AS customers "
    f"FROM ({silver_jobs.SILVER_CUSTOMERS_SCD1_SQL}) c GROUP BY gender")

CHIP_USAGE_MIX_SQL = (
    f"WITH s AS ({silver_jobs.SILVER_TRANSACTIONS_VALIDATED_SQL}), "
    "g AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, use_chip, count(*) AS transactions "
    "FROM s GROUP BY 1, 2) SELECT month, use_chip, transactions, "
    "transactions / sum(transactions) OVER (PARTITION BY month) AS share FROM g")

DUPLICATE_TRANSACTION_IDS_SQL = (
    "WITH t AS (" + FLATTEN_TRANSACTIONS_SQL + ") "
    "SELECT transaction_id, count(*) AS rows, count(DISTINCT file_name) AS files, count(DISTINCT amount) AS amounts, "
    "min(file_modified_at) AS first_landed, max(file_modified_at) AS last_landed, "
    "count(*) - count(DISTINCT (transaction_id, transaction_date, amount, client_id, card_id, use_chip, merchant_id, "
    "merchant_city, merchant_state, zip, mcc, errors)) AS exact_repeats "
    "FROM t WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1")

ERROR_REASON_COUNTS_SQL = (
    "WITH t AS (" + FLATTEN_TRANSACTIONS_SQL + "), "
    "all_chip AS (SELECT use_chip, count(*) AS n FROM t GROUP BY use_chip), "
    "r AS (SELECT DISTINCT rowid_ AS rid, use_chip, card_id, trim(x) AS reason FROM "
    "(SELECT row_number() OVER () AS rowid_, use_chip, card_id, unnest(string_split(errors, ',')) AS x "
    "FROM t WHERE errors IS NOT NULL) s WHERE trim(x) <> '') "
    "SELECT r.reason, r.use_chip, count(*) AS transactions, count(DISTINCT r.card_id) AS cards, "
    "count(*) / any_value(a.n) AS share FROM r JOIN all_chip a ON a.use_chip IS NOT DISTINCT FROM r.use_chip "
    "GROUP BY r.reason, r.use_chip")

TOP_MERCHANTS_BY_SPEND_SQL = (
    f"WITH fact AS ({GOLD_FACT_LOAD_SQL}), d AS ({DIM_MERCHANTS_SQL}), "
    "m AS (SELECT merchant_id, coalesce(sum(amount), 0.0) AS spend, count(*) AS transactions FROM fact "
    "GROUP BY merchant_id ORDER BY spend DESC, merchant_id ASC LIMIT 20) "
    "SELECT CAST(row_number() OVER (ORDER BY spend DESC, m.merchant_id ASC) AS INTEGER) AS rank, m.merchant_id, "
    "spend, transactions, d.merchant_city FROM m LEFT JOIN d ON d.merchant_id = m.merchant_id AND d.is_active")

CUSTOMER_DEBT_AND_SPEND_SQL = (
    f"WITH fact AS ({GOLD_FACT_LOAD_SQL}), c AS ({silver_jobs.SILVER_CUSTOMERS_SCD1_SQL}), "
    "s AS (SELECT customer_id, count(*) AS n, sum(amount) AS spend FROM fact "
    "WHERE transaction_date >= TIMESTAMPTZ '2024-01-30 00:00:00+00' "
    "AND transaction_date < TIMESTAMPTZ '2024-04-29 00:00:00+00' GROUP BY customer_id) "
    "SELECT c.customer_id, CASE WHEN c.yearly_income <> 0 THEN c.total_debt / c.yearly_income END AS debt_to_income, "
    "coalesce(s.n, 0) AS transactions_90d, coalesce(s.spend, 0.0) AS spend_90d "
    "FROM c LEFT JOIN s ON s.customer_id = c.customer_id")


def _with_star(body: str) -> str:
    return f"WITH star AS ({STAR_TRANSACTIONS_SQL}) {body}"


MONTHLY_SPEND_BY_CARD_BRAND_SQL = _with_star(
    "SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, card_brand, count(*) AS transactions, "
    "coalesce(sum(amount), 0.0) AS spend, count(*) FILTER (WHERE amount < 0) AS refunds FROM star GROUP BY 1, 2")

SPEND_BY_MERCHANT_CATEGORY_SQL = _with_star(
    "SELECT mcc, count(*) AS transactions, sum(amount) AS spend, avg(amount) AS avg_amount, "
    "count(DISTINCT customer_id) AS customers, count(DISTINCT merchant_id) AS merchants FROM star GROUP BY mcc")

MERCHANT_SPEND_BY_STATE_SQL = _with_star(
    "SELECT merchant_state, upper(trim(merchant_city)) AS city_key, count(*) AS transactions, sum(amount) AS spend, "
    "count(DISTINCT merchant_id) AS merchants FROM star GROUP BY 1, 2")

SPEND_BY_CREDIT_BAND_AT_LOAD_SQL = (
    f"WITH star AS ({STAR_TRANSACTIONS_SQL}), d AS ({DIM_CUSTOMERS_SQL}), "
    "now AS (SELECT customer_id, CAST(floor(credit_score / 50) * 50 AS INTEGER) AS band FROM d WHERE is_active), "
    "s AS (SELECT star.*, CAST(floor(credit_score / 50) * 50 AS INTEGER) AS band FROM star) "
    "SELECT s.band, count(*) AS transactions, count(DISTINCT s.customer_id) AS customers, sum(amount) AS spend, "
    "count(*) FILTER (WHERE s.band IS DISTINCT FROM now.band) AS current_band_differs "
    "FROM s LEFT JOIN now ON now.customer_id = s.customer_id GROUP BY s.band")
