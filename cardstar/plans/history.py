"""One-pass rebuild of the whole warehouse from landed feed rows.

Given every landed record with its landing time, the daily schedule decides which
run took each file. Because every merge rule of the daily load is a function of the
rows a key has seen so far, the state after all runs can be stated per key and
computed in one plan per table: the current-state tables are a latest row per key,
the versioned dimensions are a ``lag`` over each key's per-run rows, and the fact
keeps each id's first load and links it with an equi-join plus a validity range.
The daily incremental load (:mod:`cardstar.plans.daily`) produces the same tables run
by run; tests check that both agree.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.operators.conform import conform_cards, conform_transactions, stamp_runs
from cardstar.operators.facts import first_loads, link_history, star_join
from cardstar.operators.flatten import flatten
from cardstar.operators.quality import drop_invalid
from cardstar.operators.scd1 import latest_per_key
from cardstar.operators.scd2 import scd2_history
from cardstar.session import fresh_folder, use_utc
from cardstar.sources.catalog import CURRENT, PART, NamedTable
from cardstar.specs import (
    CARDS, DIMENSIONS_BY_NAME, FACT_LINKS, MERCHANT_COLUMNS, SILVER_RULES_BY_TABLE, TRANSACTIONS,
    USERS, FeedSpec, Schedule)

STAR_COLUMNS = ("transaction_id", "transaction_date", "amount", "customer_id", "card_id", "merchant_id",
                "customer_version_start", "credit_score", "yearly_income",
                "card_version_start", "card_brand", "card_type", "card_on_dark_web",
                "merchant_version_start", "merchant_city", "merchant_state", "mcc")

# Within-run tie-break of merchant rows: latest transaction, then landing, then values.
MERCHANT_ORDER = ("transaction_date", "transaction_id", "file_modified_at", "file_name",
                  "merchant_city", "merchant_state", "zip", "mcc")


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """A table of the feed folder, stored as ``<folder>/<name>.parquet``. A declared
    ``schema`` skips reading file footers to infer one."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def record_order(spec: FeedSpec) -> list[str]:
    """Within-run tie-break of a record feed: landing time, file, then the remaining
    columns left to right (all compared with nulls lowest)."""
    rest = [c for c in spec.columns if c != spec.key]
    return ["file_modified_at", "file_name", *rest]


def current_state(rows: DataFrame, spec: FeedSpec, count_as: str | None = None) -> DataFrame:
    """Latest row per key by run, then the record tie-break; ``modifiedDate`` is its run."""
    keyed = rows.where(F.col(spec.key).isNotNull())
    latest = latest_per_key(keyed, [spec.key], ["run_as_of", *record_order(spec)], count_as)
    extra = [count_as] if count_as else []
    return latest.select(*spec.columns, F.col("run_as_of").alias("modifiedDate"), *extra)


def per_run_state(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """The winning row of each key within each run, ``modifiedDate`` being the run."""
    keyed = rows.where(F.col(spec.key).isNotNull())
    latest = latest_per_key(keyed, [spec.key, "run_as_of"], record_order(spec))
    return latest.select(*spec.columns, F.col("run_as_of").alias("modifiedDate"))


class Warehouse:
    """The warehouse after every daily run, computed in one pass from the feed tables.

    ``folder`` holds ``user_feed``, ``card_feed`` and ``txn_feed`` as Parquet: nested
    records with ``file_name`` and ``file_modified_at``. All tables are lazy frames.
    """

    def __init__(self, spark: SparkSession, folder: str, schedule: Schedule = Schedule(), schema: str = "rebuilt"):
        self.spark = use_utc(spark)
        self.folder = folder
        self.schedule = schedule
        self.schema = schema

    def published(self, name: str) -> DataFrame:
        """Write a table under its name in ``schema``, in place of what that name showed, and return it as stored."""
        rows = getattr(self, name)
        table = NamedTable(self.spark, f"{self.schema}.{name}", fresh_folder(self.spark, "rebuilt"))
        table.load(rows.withColumn(PART, F.lit(CURRENT)), "all")
        return table.rows().select(*rows.columns)

    def stage(self) -> None:
        """Keep a copy of the flattened transactions, so that tables made from them don't parse the feed again."""
        self.transactions = self.published("transactions")

    def feed(self, spec: FeedSpec) -> DataFrame:
        return read_table(self.spark, self.folder, spec.feed_table, schema=spec.feed_schema())

    def bronze(self, spec: FeedSpec) -> DataFrame:
        """Flattened rows of a feed, each with the run that took its file."""
        return stamp_runs(flatten(self.feed(spec), spec), self.schedule)

    @cached_property
    def users(self) -> DataFrame:
        return self.bronze(USERS)

    @cached_property
    def cards(self) -> DataFrame:
        return self.bronze(CARDS)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.bronze(TRANSACTIONS)

    # silver -----------------------------------------------------------------
    @cached_property
    def transactions_data(self) -> DataFrame:
        conformed = conform_transactions(self.transactions)
        return drop_invalid(conformed, SILVER_RULES_BY_TABLE["transactions_data"])

    @cached_property
    def merchant_rows(self) -> DataFrame:
        """Merchant rows with the order helpers and the landing columns of their file."""
        return (self.transactions.where(F.col("merchant_id").isNotNull())
                .select(*MERCHANT_COLUMNS, F.col("run_as_of").alias("modifiedDate"),
                        "transaction_date", "transaction_id", "file_modified_at", "file_name"))

    @cached_property
    def merchants_data(self) -> DataFrame:
        latest = latest_per_key(self.merchant_rows, ["merchant_id"], ["modifiedDate", *MERCHANT_ORDER])
        return latest.select(*MERCHANT_COLUMNS, "modifiedDate")

    @cached_property
    def merchants_per_run(self) -> DataFrame:
        latest = latest_per_key(self.merchant_rows, ["merchant_id", "modifiedDate"], list(MERCHANT_ORDER))
        return latest.select(*MERCHANT_COLUMNS, "modifiedDate")

    @cached_property
    def cards_data(self) -> DataFrame:
        return conform_cards(current_state(self.cards, CARDS))

    @cached_property
    def customers_data(self) -> DataFrame:
        return current_state(self.users, USERS)

    # gold -------------------------------------------------------------------
    @cached_property
    def dim_merchants(self) -> DataFrame:
        return scd2_history(self.merchants_per_run, DIMENSIONS_BY_NAME["dim_merchants"].keys)

    @cached_property
    def dim_cards(self) -> DataFrame:
        return scd2_history(conform_cards(per_run_state(self.cards, CARDS)),
                            DIMENSIONS_BY_NAME["dim_cards"].keys)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return scd2_history(per_run_state(self.users, USERS),
                            DIMENSIONS_BY_NAME["dim_customers"].keys)

    def dimension(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def facts(self) -> DataFrame:
        """The fact's rows without surrogate keys, for reports that need no dimension version."""
        return first_loads(self.transactions_data)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        fact = self.facts
        for link in FACT_LINKS:
            fact = link_history(fact, self.dimension(link.dimension), link)
        return fact

    @cached_property
    def star_transactions(self) -> DataFrame:
        """Facts with the attributes of the versions their keys name.

        The same as :func:`star_join` of the fact with the three dimensions on their
        surrogate keys; the attributes are carried out of the linking join itself,
        which saves three shuffles of the fact.
        """
        carry = {
            "customer_sk": {"start_date": "customer_version_start", "credit_score": "credit_score",
                            "yearly_income": "yearly_income"},
            "card_sk": {"start_date": "card_version_start", "card_brand": "card_brand", "card_type": "card_type",
                        "card_on_dark_web": "card_on_dark_web"},
            "merchant_sk": {"start_date": "merchant_version_start", "merchant_city": "merchant_city",
                            "merchant_state": "merchant_state", "mcc": "mcc"},
        }
        fact = self.facts.drop("use_chip")
        for link in FACT_LINKS:
            fact = link_history(fact, self.dimension(link.dimension), link, carry=carry[link.sk_col])
        return fact.select(*STAR_COLUMNS)

    def star_by_surrogate_keys(self) -> DataFrame:
        """The star built literally: the fact joined to each dimension on its surrogate key."""
        star = star_join(self.fact_transactions, {
            "customer_sk": (self.dim_customers, {"start_date": "customer_version_start",
                                                 "credit_score": "credit_score",
                                                 "yearly_income": "yearly_income"}),
            "card_sk": (self.dim_cards, {"start_date": "card_version_start",
                                         "card_brand": "card_brand", "card_type": "card_type",
                                         "card_on_dark_web": "card_on_dark_web"}),
            "merchant_sk": (self.dim_merchants, {"start_date": "merchant_version_start",
                                                 "merchant_city": "merchant_city",
                                                 "merchant_state": "merchant_state",
                                                 "mcc": "mcc"}),
        })
        return star.select(*STAR_COLUMNS)
