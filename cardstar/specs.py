"""Load specifications: feeds, their fields, dimensions and fact links.

The card-payment model is a preset built from these small frozen dataclasses, so the
same operators run on any feed with a declared nested schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StringType, StructField, StructType, TimestampType


@dataclass(frozen=True)
class Leaf:
    """One raw leaf: its dotted path below the record root, flat name and kind.

    Kinds: ``text`` (kept as sent), ``int``, ``long``, ``decimal``, ``money``,
    ``flag`` and ``timestamp``. ``strip`` lists the characters money text drops.
    """

    path: str
    name: str
    kind: str = "text"
    strip: str = "$,"


@dataclass(frozen=True)
class FeedSpec:
    """A landing feed: nested record root, leaves in bronze column order, business key."""

    source: str
    feed_table: str
    root: str
    leaves: tuple[Leaf, ...]
    key: str
    bronze_table: str

    @property
    def typed_columns(self) -> list[str]:
        return [leaf.name for leaf in self.leaves if leaf.kind != "text"]

    @property
    def columns(self) -> list[str]:
        return [leaf.name for leaf in self.leaves]

    def raw_schema(self) -> StructType:
        """The declared nested schema of one landing record: every leaf a string."""
        def build(prefix: str, paths: list[str]) -> StructType:
            fields: list[StructField] = []
            seen: list[str] = []
            for path in paths:
                head = path.split(".", 1)[0]
                if head not in seen:
                    seen.append(head)
            for head in seen:
                below = [p.split(".", 1)[1] for p in paths if p.startswith(head + ".")]
                if below:
                    fields.append(StructField(head, build(head, below), True))
                else:
                    fields.append(StructField(head, StringType(), True))
            return StructType(fields)

        return StructType([StructField(self.root, build(self.root, [l.path for l in self.leaves]), True)])

    def feed_schema(self) -> StructType:
        """Schema of a landed-records table: file name, landing time, nested record."""
        return StructType([StructField("file_name", StringType(), True),
                           StructField("file_modified_at", TimestampType(), True),
                           *self.raw_schema().fields])


@dataclass(frozen=True)
class DimensionSpec:
    """A versioned dimension: silver source, gold target, business keys, sequence column."""

    name: str
    source_table: str
    keys: tuple[str, ...]
    sequence_col: str = "modifiedDate"
    exclude: tuple[str, ...] = ()


@dataclass(frozen=True)
class LinkSpec:
    """A fact-to-dimension link: fact business key, dimension key, surrogate key column."""

    dimension: str
    fact_key: str
    dim_key: str
    sk_col: str


@dataclass(frozen=True)
class Schedule:
    """Daily runs at ``run_hour`` UTC, the first at ``first_run``."""

    run_hour: int = 6
    first_run: str = "2024-03-01 06:00:00"


# Customer records: raw leaves under `customer`, in bronze column order.
USERS = FeedSpec(
    source="users", feed_table="user_feed", root="customer", key="customer_id",
    bronze_table="bronze_users",
    leaves=(
        Leaf("id", "customer_id", "int"),
        Leaf("personal.address", "address"),
        Leaf("personal.birth_month", "birth_month"),
        Leaf("personal.birth_year", "birth_year", "int"),
        Leaf("personal.gender", "gender"),
        Leaf("personal.current_age", "current_age", "int"),
        Leaf("personal.retirement_age", "retirement_age", "int"),
        Leaf("financial.credit_score", "credit_score", "int"),
        Leaf("financial.num_credit_cards", "num_credit_cards", "int"),
        Leaf("financial.total_debt", "total_debt", "money"),
        Leaf("financial.yearly_income", "yearly_income", "money"),
        Leaf("financial.per_capita_income", "per_capita_income", "money"),
        Leaf("location.latitude", "latitude", "money"),
        Leaf("location.longitude", "longitude", "money"),
    ),
)

# Card records: raw leaves under `card`, in bronze column order.
CARDS = FeedSpec(
    source="cards", feed_table="card_feed", root="card", key="card_id",
    bronze_table="bronze_cards",
    leaves=(
        Leaf("id", "card_id", "int"),
        Leaf("client_id", "client_id", "int"),
        Leaf("details.card_brand", "card_brand"),
        Leaf("details.card_type", "card_type"),
        Leaf("details.card_number", "card_number", "long"),
        Leaf("details.expires", "expires"),
        Leaf("details.cvv", "cvv", "int"),
        Leaf("details.has_chip", "has_chip", "flag"),
        Leaf("history.num_cards_issued", "num_cards_issued", "int"),
        Leaf("history.credit_limit", "credit_limit", "money", strip="$,%"),
        Leaf("history.acct_open_date", "acct_open_date"),
        Leaf("history.year_pin_last_changed", "year_pin_last_changed", "int"),
        Leaf("security.card_on_dark_web", "card_on_dark_web", "flag"),
    ),
)

# Transaction records with embedded merchant fields: raw leaves under `transaction`.
TRANSACTIONS = FeedSpec(
    source="transactions", feed_table="txn_feed", root="transaction", key="transaction_id",
    bronze_table="bronze_transactions",
    leaves=(
        Leaf("id", "transaction_id", "int"),
        Leaf("date", "transaction_date", "timestamp"),
        Leaf("amount", "amount", "money"),
        Leaf("client.client_id", "client_id", "int"),
        Leaf("client.card_id", "card_id", "int"),
        Leaf("client.use_chip", "use_chip"),
        Leaf("merchant.merchant_id", "merchant_id", "int"),
        Leaf("merchant.city", "merchant_city"),
        Leaf("merchant.state", "merchant_state"),
        Leaf("merchant.zip", "zip", "decimal"),
        Leaf("merchant.mcc", "mcc", "int"),
        Leaf("errors", "errors"),
    ),
)

FEEDS = (USERS, CARDS, TRANSACTIONS)
FEEDS_BY_SOURCE = {feed.source: feed for feed in FEEDS}

# Silver column lists.
TRANSACTIONS_DATA_COLUMNS = ("transaction_id", "transaction_date", "amount", "customer_id",
                             "card_id", "use_chip", "merchant_id", "modifiedDate")
MERCHANT_COLUMNS = ("merchant_id", "merchant_city", "merchant_state", "zip", "mcc")

# The three versioned dimensions, in load order.
DIMENSIONS = (
    DimensionSpec("dim_merchants", "merchants_data", ("merchant_id",)),
    DimensionSpec("dim_cards", "cards_data", ("card_id",)),
    DimensionSpec("dim_customers", "customers_data", ("customer_id",)),
)
DIMENSIONS_BY_NAME = {d.name: d for d in DIMENSIONS}

# Fact-to-dimension links of fact_transactions.
FACT_LINKS = (
    LinkSpec("dim_customers", "customer_id", "customer_id", "customer_sk"),
    LinkSpec("dim_cards", "card_id", "card_id", "card_sk"),
    LinkSpec("dim_merchants", "merchant_id", "merchant_id", "merchant_sk"),
)

# Columns that an SCD2 version adds to its silver source.
SCD2_COLUMNS = ("surrogate_key", "is_active", "start_date", "end_date")


@dataclass(frozen=True)
class RuleSet:
    """Named not-null style rules of one silver table, as SQL predicates."""

    table: str
    rules: tuple[tuple[str, str], ...] = field(default_factory=tuple)


# The seven silver rules: four on the fact, one per current-state dimension.
SILVER_RULES = (
    RuleSet("transactions_data", (
        ("rule_1", "transaction_id IS NOT NULL"),
        ("rule_2", "customer_id IS NOT NULL"),
        ("rule_3", "card_id IS NOT NULL"),
        ("rule_4", "merchant_id IS NOT NULL"),
    )),
    RuleSet("merchants_data", (("merchant_id", "merchant_id IS NOT NULL"),)),
    RuleSet("cards_data", (("card_id", "card_id IS NOT NULL"),)),
    RuleSet("customers_data", (("customer_id", "customer_id IS NOT NULL"),)),
)
SILVER_RULES_BY_TABLE = {r.table: r for r in SILVER_RULES}
