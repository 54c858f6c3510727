"""Gold layer: versioned dimensions, the fact table and their audits."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardstar.functions.keys import differs, open_end
from cardstar.operators.facts import first_loads, link_history
from cardstar.operators.scd1 import latest_per_key
from cardstar.operators.scd2 import active_keys, dimension_as_of, scd2_initial
from cardstar.plans.history import Warehouse, per_run_state, record_order
from cardstar.plans.runs import landed_files, run_calendar
from cardstar.session import fresh_folder
from cardstar.sources.catalog import NamedTable, create_if_absent
from cardstar.jobs.parsing import sql_flatten
from cardstar.jobs.silver import (
    SILVER_CARDS_SCD1_SQL, SILVER_CUSTOMERS_SCD1_SQL, SILVER_TRANSACTIONS_VALIDATED_SQL, run_stamp_sql)
from cardstar.specs import CARDS, DIMENSIONS, FACT_LINKS, TRANSACTIONS, USERS, Schedule

FACT_COLUMNS = ("transaction_id", "transaction_date", "amount", "customer_id", "card_id", "use_chip",
                "merchant_id", "modifiedDate", "customer_sk", "card_sk", "merchant_sk")


def gold_dim_customers_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The fully versioned customer dimension after every daily run."""
    return Warehouse(spark, folder).published("dim_customers")


def gold_dim_cards_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The fully versioned card dimension after every daily run."""
    return Warehouse(spark, folder).published("dim_cards")


def gold_dim_merchants_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The fully versioned merchant dimension after every daily run."""
    return Warehouse(spark, folder).published("dim_merchants")


def gold_dimensions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three dimensions; per dimension and run: versions opened for new keys, opened for
    changed keys, closed, and active versions after the run."""
    wh = Warehouse(spark, folder)
    frames = []
    for spec in DIMENSIONS:
        dim = wh.published(spec.name)
        source_runs = {"dim_merchants": wh.merchants_per_run, "dim_cards": wh.cards,
                       "dim_customers": wh.users}[spec.name]
        run_col = "modifiedDate" if spec.name == "dim_merchants" else "run_as_of"
        key = spec.keys[0]
        runs = (source_runs.where(F.col(key).isNotNull())
                .select(F.col(run_col).alias("run_as_of")).distinct())
        first = F.min("start_date").over(Window.partitionBy(*spec.keys))
        marked = dim.select("start_date", "end_date", (F.col("start_date") == first).alias("_new"))
        opened = marked.groupBy(F.col("start_date").alias("run_as_of")).agg(
            F.count_if("_new").alias("opened_new"), F.count_if(~F.col("_new")).alias("opened_changed"))
        closed = (marked.where(F.col("end_date") != open_end())
                  .groupBy(F.col("end_date").alias("run_as_of")).agg(F.count(F.lit(1)).alias("closed")))
        per_run = (runs.join(opened, "run_as_of", "left").join(closed, "run_as_of", "left")
                   .select(F.lit(spec.name).alias("dimension"), "run_as_of",
                           F.coalesce("opened_new", F.lit(0)).alias("opened_new"),
                           F.coalesce("opened_changed", F.lit(0)).alias("opened_changed"),
                           F.coalesce("closed", F.lit(0)).alias("closed")))
        frames.append(per_run)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    cumulative = Window.partitionBy("dimension").orderBy("run_as_of").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("active_after", F.sum("opened_new").over(cumulative).cast("bigint"))


def scd2_initial_load(spark: SparkSession, folder: str, schedule: Schedule = Schedule(),
                      table: NamedTable | None = None) -> DataFrame:
    """First load of the customer dimension from the current-state table after the
    first daily run: every customer becomes an open version.

    The dimension is created only if there is no such ``table`` (by default a new one); a second
    attempt writes nothing. The stored dimension is returned.
    """
    wh = Warehouse(spark, folder, schedule)
    first = F.to_timestamp(F.lit(schedule.first_run))
    rows = wh.users.where((F.col("run_as_of") == first) & F.col("customer_id").isNotNull())
    latest = latest_per_key(rows, ["customer_id"], ["run_as_of", *record_order(USERS)])
    source = latest.select(*USERS.columns, F.col("run_as_of").alias("modifiedDate"))
    initial = scd2_initial(source, ["customer_id"], schedule.first_run)
    root = fresh_folder(spark, "initial")
    table = table or NamedTable(spark, f"initial_{root[-12:]}.dim_customers", root)
    create_if_absent(table, initial)
    create_if_absent(table, initial)  # the table exists now: nothing is written
    return table.rows()


def dimension_change_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Per run after the first: customers whose current-state row is newer than their
    active version, with the names of the columns that differ null-safely.

    A key read in a run is compared with its previous row (the active version's
    values). A key last sent unchanged stays newer than its version on the following
    runs until it is sent again; those runs list it with no changed columns.
    """
    wh = Warehouse(spark, folder)
    rows = per_run_state(wh.users, USERS)
    compare = [c for c in rows.columns if c not in ("customer_id", "modifiedDate")]
    w = Window.partitionBy("customer_id").orderBy("modifiedDate")
    names = F.array(*[F.when(differs(F.col(c), F.lag(F.col(c)).over(w)), F.lit(c)) for c in compare])
    marked = rows.select(
        "customer_id", F.col("modifiedDate").alias("run_as_of"),
        F.lag("modifiedDate").over(w).alias("_prev"), F.lead("modifiedDate").over(w).alias("_next"),
        F.filter(names, lambda x: x.isNotNull()).alias("changed_columns"))
    seen = marked.where(F.col("_prev").isNotNull())
    last_run = run_calendar(landed_files(spark, folder), "modified_at").agg(F.max("run_as_of")).first()[0]
    # Runs after an unchanged resend, up to the key's next appearance, list the key too.
    quiet = (seen.where(F.size("changed_columns") == 0)
             .withColumn("_from", F.col("run_as_of") + F.expr("INTERVAL 1 DAY"))
             .withColumn("_to", F.coalesce(F.col("_next") - F.expr("INTERVAL 1 DAY"), F.lit(last_run)))
             .select("customer_id", F.explode(F.when(F.col("_from") <= F.col("_to"), F.sequence(
                 "_from", "_to", F.expr("INTERVAL 1 DAY")))).alias("run_as_of"))
             .where(F.col("run_as_of").isNotNull()))
    quiet = quiet.select("run_as_of", "customer_id",
                         F.array().cast("array<string>").alias("changed_columns"))
    out = seen.select("run_as_of", "customer_id", "changed_columns").unionByName(quiet)
    return out.withColumn("is_change", F.size("changed_columns") > 0)


def cards_without_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Current cards whose holder is missing from the current customer table."""
    wh = Warehouse(spark, folder)
    customers = wh.customers_data.select(F.col("customer_id").alias("client_id"))
    return (wh.cards_data.join(customers, "client_id", "left_anti")
            .select("card_id", "client_id", "modifiedDate"))


def customers_as_of(spark: SparkSession, folder: str,
                    ts: dt.datetime = dt.datetime(2024, 3, 20, 12, 0, 0)) -> DataFrame:
    """The customer dimension as it stood at instant ``ts`` (UTC)."""
    dim = Warehouse(spark, folder).dim_customers
    return dimension_as_of(dim, ts).select("customer_id", "credit_score", "yearly_income", "total_debt",
                                           "address", "start_date", "end_date")


def _integrity(dim: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("start_date")
    per_version = dim.select(*keys, "surrogate_key", "is_active",
                             F.when(F.lead("start_date").over(w).isNull(), F.col("end_date") != open_end())
                             .otherwise(F.col("end_date") != F.lead("start_date").over(w)).alias("_gap"))
    per_key = per_version.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(~F.col("is_active")).alias("closed"),
        F.count_if("is_active").alias("active"), F.max(F.col("_gap").cast("int")).alias("gap"))
    dup = (dim.groupBy("surrogate_key").count().where(F.col("count") > 1)
           .agg(F.count(F.lit(1)).alias("duplicate_surrogates")))
    summary = per_key.agg(
        F.count(F.lit(1)).alias("keys"), F.sum("versions").cast("bigint").alias("versions"),
        F.sum("closed").cast("bigint").alias("closed"),
        F.count_if(F.col("active") != 1).alias("bad_active"),
        F.count_if(F.col("gap") == 1).alias("bad_intervals"))
    # two one-row aggregates side by side: union them and take each column's value
    both = summary.unionByName(dup, allowMissingColumns=True)
    cols = ["keys", "versions", "closed", "bad_active", "bad_intervals", "duplicate_surrogates"]
    return (both.agg(*[F.max(c).alias(c) for c in cols])
            .select(F.lit(name).alias("dimension"), "keys", "versions", "closed", "bad_active",
                    "bad_intervals", "duplicate_surrogates"))


def scd2_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension: keys, versions, closed versions and the three integrity counts
    (keys without one active version, broken intervals, repeated surrogate keys)."""
    wh = Warehouse(spark, folder)
    parts = [_integrity(wh.dimension(d.name), d.name, d.keys) for d in DIMENSIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def customer_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: versions, first and last start, and credit-score changes."""
    dim = Warehouse(spark, folder).dim_customers
    w = Window.partitionBy("customer_id").orderBy("start_date")
    prev = F.lag("credit_score").over(w)
    marked = dim.select("customer_id", "start_date",
                        (F.lag("start_date").over(w).isNotNull() & differs(F.col("credit_score"), prev))
                        .alias("_chg"))
    return marked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_change"), F.count_if("_chg").alias("credit_score_changes"))


def gold_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after every daily run: each id's first load, linked to the
    customer, card and merchant versions active when its keys were filled."""
    return Warehouse(spark, folder).published("fact_transactions").select(*FACT_COLUMNS)


def fact_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: silver rows, rows inserted (unseen ids), rows ignored as known, and
    known rows whose amount or date differs from every stored row of their id."""
    rows = Warehouse(spark, folder).transactions_data
    first = rows.groupBy("transaction_id").agg(F.min("modifiedDate").alias("_first"))
    marked = rows.join(first, "transaction_id")
    stored = (marked.where(F.col("modifiedDate") == F.col("_first"))
              .select("transaction_id", F.col("amount").alias("_a"), F.col("transaction_date").alias("_d"))
              .distinct())
    known = marked.where(F.col("modifiedDate") > F.col("_first"))
    changed = known.join(stored, (known["transaction_id"] == stored["transaction_id"])
                         & known["amount"].eqNullSafe(stored["_a"])
                         & known["transaction_date"].eqNullSafe(stored["_d"]), "left_anti")
    changed_by_run = changed.groupBy(F.col("modifiedDate").alias("run_as_of")).agg(
        F.count(F.lit(1)).alias("ignored_changed"))
    by_run = marked.groupBy(F.col("modifiedDate").alias("run_as_of")).agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("modifiedDate") == F.col("_first")).alias("inserted"),
        F.count_if(F.col("modifiedDate") > F.col("_first")).alias("ignored_known"))
    return (by_run.join(changed_by_run, "run_as_of", "left")
            .select("run_as_of", "silver_rows", "inserted", "ignored_known",
                    F.coalesce("ignored_changed", F.lit(0)).alias("ignored_changed")))


def fill_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with, per link, the run that filled the key (null if never), taken
    from the linking join itself."""
    wh = Warehouse(spark, folder)
    fact = first_loads(wh.transactions_data).select("transaction_id", "modifiedDate", *[
        l.fact_key for l in FACT_LINKS])
    for link in FACT_LINKS:
        fact = link_history(fact, wh.dimension(link.dimension), link, fill_run_as=f"fill__{link.sk_col}")
    return fact.select("modifiedDate", *[f"fill__{l.sk_col}" for l in FACT_LINKS])


def fact_fill_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and link: keys filled in the run and keys still null after it."""
    fills = fill_runs(spark, folder)
    names = [l.sk_col for l in FACT_LINKS]
    stacked = fills.select("modifiedDate", F.expr(
        f"stack({len(names)}, " + ", ".join(f"'{n}', `fill__{n}`" for n in names) + ") as (link, fill_run)"))
    loaded = stacked.groupBy("link", F.col("modifiedDate").alias("run_as_of")).agg(
        F.count(F.lit(1)).alias("_loaded"))
    filled = (stacked.where(F.col("fill_run").isNotNull())
              .groupBy("link", F.col("fill_run").alias("run_as_of")).agg(F.count(F.lit(1)).alias("_filled")))
    calendar = run_calendar(landed_files(spark, folder), "modified_at")
    grid = calendar.select("run_as_of", F.explode(F.array(*[F.lit(n) for n in names])).alias("link"))
    w = Window.partitionBy("link").orderBy("run_as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = (grid.join(loaded, ["link", "run_as_of"], "left").join(filled, ["link", "run_as_of"], "left")
              .fillna(0, ["_loaded", "_filled"]))
    return joined.select(
        "run_as_of", "link", F.col("_filled").alias("filled"),
        (F.sum("_loaded").over(w) - F.sum("_filled").over(w)).cast("bigint").alias("still_null"))


def late_linked_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Per link and fill run: facts loaded with the key null and linked by a later run,
    and the longest wait in whole days."""
    fills = fill_runs(spark, folder)
    names = [l.sk_col for l in FACT_LINKS]
    stacked = fills.select("modifiedDate", F.expr(
        f"stack({len(names)}, " + ", ".join(f"'{n}', `fill__{n}`" for n in names) + ") as (link, fill_run)"))
    late = stacked.where(F.col("fill_run") > F.col("modifiedDate"))
    wait = F.floor((F.unix_micros("fill_run") - F.unix_micros("modifiedDate")) / F.lit(86_400_000_000))
    return late.groupBy("link", "fill_run").agg(F.count(F.lit(1)).alias("facts"),
                                                F.max(wait).cast("int").alias("max_wait_days"))


def active_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Card id to current surrogate key: the lookup used to link facts."""
    return active_keys(Warehouse(spark, folder).dim_cards, ["card_id"], "card_sk")


def star_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with the attributes of the dimension versions their keys name."""
    return Warehouse(spark, folder).star_transactions


def fact_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per link: facts, linked, null, dangling keys, and links to the wrong business key."""
    wh = Warehouse(spark, folder)
    fact = wh.published("fact_transactions")  # written once; each link then reads two of its columns
    frames = []
    for link in FACT_LINKS:
        dim = wh.dimension(link.dimension).select(F.col("surrogate_key").alias("_sk"),
                                                  F.col(link.dim_key).alias("_bk"), F.lit(True).alias("_hit"))
        j = fact.select(link.sk_col, link.fact_key).join(dim, F.col(link.sk_col) == F.col("_sk"), "left")
        frames.append(j.agg(
            F.count(F.lit(1)).alias("facts"),
            F.count_if(F.col("_hit").isNotNull()).alias("linked"),
            F.count_if(F.col(link.sk_col).isNull()).alias("null_keys"),
            F.count_if(F.col(link.sk_col).isNotNull() & F.col("_hit").isNull()).alias("dangling"),
            F.count_if(F.col("_hit").isNotNull() & differs(F.col("_bk"), F.col(link.fact_key)))
            .alias("wrong_business_key"))
            .select(F.lit(link.sk_col).alias("link"), "*"))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# Expected-result SQL (DuckDB dialect, over views named as the landed tables) for the
# versioned dimensions and the fact, used to test the jobs. It states the same
# per-key rules in SQL: per-run winners, a version wherever a run's row differs
# null-safely from the key's previous row, and key filling at max(load, first start).
def _sk_sql(key: str, start: str) -> str:
    text = f"CAST({key} AS VARCHAR)"
    return f"sha256(concat_ws('|', '', length({text}) || ':' || {text}, CAST(epoch_us({start}) AS VARCHAR)))"


def _per_run_sql(spec, flat_sql: str, order: list[str], cols: list[str], convert: dict[str, str]) -> str:
    order_sql = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    select = ", ".join(convert.get(c, c) + (f" AS {c}" if c in convert else "") for c in cols)
    return (f"WITH flat AS (SELECT *, {run_stamp_sql('file_modified_at')} AS run_as_of FROM ({flat_sql}) f "
            f"WHERE {spec.key} IS NOT NULL), "
            f"ranked AS (SELECT *, row_number() OVER (PARTITION BY {spec.key}, run_as_of ORDER BY {order_sql}) AS rn "
            f"FROM flat) SELECT {select}, run_as_of AS modifiedDate FROM ranked WHERE rn = 1")


def _history_sql(per_run: str, key: str, cols: list[str]) -> str:
    compare = [c for c in cols if c != key]
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in compare)
    all_cols = ", ".join(cols)
    return (f"WITH per_run AS ({per_run}), "
            f"marked AS (SELECT *, lag(modifiedDate) OVER w IS NULL OR {changed} AS opens FROM per_run "
            f"WINDOW w AS (PARTITION BY {key} ORDER BY modifiedDate)), "
            f"v AS (SELECT * FROM marked WHERE opens) "
            f"SELECT {_sk_sql(key, 'modifiedDate')} AS surrogate_key, {all_cols}, modifiedDate, "
            f"lead(modifiedDate) OVER w IS NULL AS is_active, modifiedDate AS start_date, "
            f"coalesce(lead(modifiedDate) OVER w, TIMESTAMPTZ '3000-01-01 00:00:00+00') AS end_date "
            f"FROM v WINDOW w AS (PARTITION BY {key} ORDER BY modifiedDate)")


def _month_year_sql(col: str) -> str:
    t = f"trim({col})"
    m = f"TRY_CAST(regexp_extract({t}, '^([0-9]{{1,2}})/([0-9]{{4}}|[0-9]{{2}})$', 1) AS INTEGER)"
    y = f"regexp_extract({t}, '^([0-9]{{1,2}})/([0-9]{{4}}|[0-9]{{2}})$', 2)"
    year = (f"CASE WHEN length({y}) = 4 THEN TRY_CAST({y} AS INTEGER) WHEN TRY_CAST({y} AS INTEGER) >= 69 "
            f"THEN TRY_CAST({y} AS INTEGER) + 1900 ELSE TRY_CAST({y} AS INTEGER) + 2000 END")
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/([0-9]{{4}}|[0-9]{{2}})') AND {m} BETWEEN 1 AND 12 "
            f"THEN make_date({year}, {m}, 1) END")


_USER_COLS = list(USERS.columns)
_CARD_COLS = list(CARDS.columns)
DIM_CUSTOMERS_SQL = _history_sql(
    _per_run_sql(USERS, sql_flatten(USERS), record_order(USERS), _USER_COLS, {}), "customer_id", _USER_COLS)
DIM_CARDS_SQL = _history_sql(
    _per_run_sql(CARDS, sql_flatten(CARDS), record_order(CARDS), _CARD_COLS,
                 {"expires": _month_year_sql("expires"), "acct_open_date": _month_year_sql("acct_open_date")}),
    "card_id", _CARD_COLS)
_MERCHANT_COLS = ["merchant_id", "merchant_city", "merchant_state", "zip", "mcc"]
DIM_MERCHANTS_SQL = _history_sql(
    _per_run_sql(replace(TRANSACTIONS, key="merchant_id"),
                 sql_flatten(TRANSACTIONS).replace("transaction.", '"transaction".'),
                 ["transaction_date", "transaction_id", "file_modified_at", "file_name", "merchant_city",
                  "merchant_state", "zip", "mcc"], _MERCHANT_COLS, {}),
    "merchant_id", _MERCHANT_COLS)


def _fact_sql() -> str:
    links = [("customer_sk", "customer_id", DIM_CUSTOMERS_SQL, "customer_id"),
             ("card_sk", "card_id", DIM_CARDS_SQL, "card_id"),
             ("merchant_sk", "merchant_id", DIM_MERCHANTS_SQL, "merchant_id")]
    ctes = [f"silver AS ({SILVER_TRANSACTIONS_VALIDATED_SQL})",
            "fact AS (SELECT * FROM silver s WHERE modifiedDate = "
            "(SELECT min(modifiedDate) FROM silver x WHERE x.transaction_id = s.transaction_id))"]
    joins, cols = [], []
    for i, (sk, fk, dim_sql, dk) in enumerate(links):
        ctes.append(f"d{i} AS (SELECT {dk} AS k, surrogate_key, start_date, end_date, "
                    f"min(start_date) OVER (PARTITION BY {dk}) AS first_start FROM ({dim_sql}) q)")
        at = f"greatest(f.modifiedDate, d{i}.first_start)"
        joins.append(f"LEFT JOIN d{i} ON d{i}.k = f.{fk} AND d{i}.start_date <= {at} AND {at} < d{i}.end_date")
        cols.append(f"d{i}.surrogate_key AS {sk}")
    return ("WITH " + ", ".join(ctes) + " SELECT f.transaction_id, f.transaction_date, f.amount, f.customer_id, "
            "f.card_id, f.use_chip, f.merchant_id, f.modifiedDate, " + ", ".join(cols) + " FROM fact f "
            + " ".join(joins))


GOLD_FACT_LOAD_SQL = _fact_sql()

STAR_TRANSACTIONS_SQL = (
    f"WITH fact AS ({GOLD_FACT_LOAD_SQL}), dc AS ({DIM_CUSTOMERS_SQL}), dk AS ({DIM_CARDS_SQL}), "
    f"dm AS ({DIM_MERCHANTS_SQL}) "
    "SELECT f.transaction_id, f.transaction_date, f.amount, f.customer_id, f.card_id, f.merchant_id, "
    "dc.start_date AS customer_version_start, dc.credit_score, dc.yearly_income, "
    "dk.start_date AS card_version_start, dk.card_brand, dk.card_type, dk.card_on_dark_web, "
    "dm.start_date AS merchant_version_start, dm.merchant_city, dm.merchant_state, dm.mcc "
    "FROM fact f LEFT JOIN dc ON dc.surrogate_key = f.customer_sk LEFT JOIN dk ON dk.surrogate_key = f.card_sk "
    "LEFT JOIN dm ON dm.surrogate_key = f.merchant_sk")

CUSTOMERS_AS_OF_SQL = (
    f"SELECT customer_id, credit_score, yearly_income, total_debt, address, start_date, end_date "
    f"FROM ({DIM_CUSTOMERS_SQL}) d WHERE start_date <= TIMESTAMPTZ '2024-03-20 12:00:00+00' "
    "AND TIMESTAMPTZ '2024-03-20 12:00:00+00' < end_date")

ACTIVE_DIMENSION_KEYS_SQL = f"SELECT card_id, surrogate_key AS card_sk FROM ({DIM_CARDS_SQL}) d WHERE is_active"

CUSTOMER_CHANGE_HISTORY_SQL = (
    f"WITH d AS ({DIM_CUSTOMERS_SQL}), m AS (SELECT customer_id, start_date, "
    "lag(start_date) OVER w IS NOT NULL AND credit_score IS DISTINCT FROM lag(credit_score) OVER w AS chg "
    "FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)) "
    "SELECT customer_id, count(*) AS versions, min(start_date) AS first_start, max(start_date) AS last_change, "
    "count(*) FILTER (WHERE chg) AS credit_score_changes FROM m GROUP BY customer_id")

CARDS_WITHOUT_CUSTOMER_SQL = (
    f"WITH k AS ({SILVER_CARDS_SCD1_SQL}), c AS ({SILVER_CUSTOMERS_SCD1_SQL}) "
    "SELECT card_id, client_id, modifiedDate FROM k "
    "WHERE client_id IS NULL OR client_id NOT IN (SELECT customer_id FROM c)")
