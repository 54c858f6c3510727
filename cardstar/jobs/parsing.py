"""Bronze flattening and reports on how raw feed text parses.

These reports let a team see bad keys, unreadable amounts and odd spellings before
the rules of the silver layer drop or null them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.functions.parse import parse_flag, parse_int, parse_money, parse_month_year, parse_timestamp
from cardstar.operators.flatten import flatten, raw_leaf, typed_leaf
from cardstar.plans.history import read_table
from cardstar.specs import CARDS, FEEDS, TRANSACTIONS, USERS, FeedSpec


def flatten_users(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer records as flat, typed bronze rows, one per record."""
    return flatten(read_table(spark, folder, USERS.feed_table), USERS)


def flatten_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Raw card records as flat, typed bronze rows, one per record."""
    return flatten(read_table(spark, folder, CARDS.feed_table), CARDS)


def flatten_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transaction records, merchant fields included, as flat typed bronze rows."""
    return flatten(read_table(spark, folder, TRANSACTIONS.feed_table), TRANSACTIONS)


def text_profile(parts: list[tuple[DataFrame, list[tuple[str, Column]]]],
                 value_of: Callable[[Column, Column], Column], keep_null: bool) -> DataFrame:
    """Distinct (field, text) pairs over several feeds with their occurrence counts.

    Each feed is unpivoted to (field, text) with one explode, the feeds are unioned
    and a single grouped count runs with partial aggregation on the map side; the
    parsed value is then computed once per distinct pair.
    """
    frames = []
    for df, fields in parts:
        pairs = F.array(*[F.struct(F.lit(name).alias("field"), col.alias("text")) for name, col in fields])
        rows = df.select(F.inline(pairs))
        if not keep_null:
            rows = rows.where(F.col("text").isNotNull())
        frames.append(rows)
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    counted = union.groupBy("field", "text").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select("field", "text", value_of(F.col("field"), F.col("text")).alias("value"),
                          "occurrences")


def _leaf(spec: FeedSpec, name: str) -> Column:
    leaf = next(l for l in spec.leaves if l.name == name)
    return raw_leaf(spec, leaf)


def parse_money_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct money text of the feeds with its number and occurrence count."""
    users = read_table(spark, folder, USERS.feed_table)
    cards = read_table(spark, folder, CARDS.feed_table)
    txns = read_table(spark, folder, TRANSACTIONS.feed_table)
    parts = [
        (users, [(n, _leaf(USERS, n)) for n in ("total_debt", "yearly_income", "per_capita_income")]),
        (cards, [("credit_limit", _leaf(CARDS, "credit_limit"))]),
        (txns, [("amount", _leaf(TRANSACTIONS, "amount"))]),
    ]
    return text_profile(
        parts, lambda field, text: F.when(field == "credit_limit", parse_money(text, "$,%"))
        .otherwise(parse_money(text, "$,")), keep_null=False)


def parse_card_flags(spark: SparkSession, folder: str) -> DataFrame:
    """How each spelling of the two card flags reads as a boolean."""
    cards = read_table(spark, folder, CARDS.feed_table)
    parts = [(cards, [(n, _leaf(CARDS, n)) for n in ("has_chip", "card_on_dark_web")])]
    return text_profile(parts, lambda field, text: parse_flag(text), keep_null=True)


def parse_card_month_year(spark: SparkSession, folder: str) -> DataFrame:
    """How each card expiry and account-open text reads as a first-of-month date."""
    cards = read_table(spark, folder, CARDS.feed_table)
    parts = [(cards, [(n, _leaf(CARDS, n)) for n in ("expires", "acct_open_date")])]
    return text_profile(parts, lambda field, text: parse_month_year(text), keep_null=True)


# Id leaves checked by parse_id_text: report field name, feed, flat name.
ID_FIELDS = (
    ("customer_id", USERS, "customer_id"),
    ("card_id", CARDS, "card_id"),
    ("card_client_id", CARDS, "client_id"),
    ("transaction_id", TRANSACTIONS, "transaction_id"),
    ("client_id", TRANSACTIONS, "client_id"),
    ("txn_card_id", TRANSACTIONS, "card_id"),
    ("merchant_id", TRANSACTIONS, "merchant_id"),
)


def parse_id_text(spark: SparkSession, folder: str) -> DataFrame:
    """How every id text of the feeds reads as a 32-bit key, with occurrence counts."""
    parts = []
    for spec in FEEDS:
        fields = [(label, _leaf(spec, name)) for label, s, name in ID_FIELDS if s is spec]
        parts.append((read_table(spark, folder, spec.feed_table), fields))
    return text_profile(parts, lambda field, text: parse_int(text), keep_null=True)


def parse_transaction_time(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows whose date text is present but cannot be read as a UTC time."""
    txns = read_table(spark, folder, TRANSACTIONS.feed_table)
    date_text = F.col("transaction.date")
    return (txns.where(date_text.isNotNull() & parse_timestamp(date_text).isNull())
            .select("file_name", F.col("transaction.id").alias("transaction_id_text"),
                    date_text.alias("date_text")))


def unparseable_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed bronze column: values sent, and values sent but unreadable."""
    frames = []
    for spec in FEEDS:
        feed = read_table(spark, folder, spec.feed_table)
        typed = [l for l in spec.leaves if l.kind != "text"]
        aggs = []
        for leaf in typed:
            raw = raw_leaf(spec, leaf)
            aggs.append(F.count(raw).alias(f"sent__{leaf.name}"))
            aggs.append(F.count_if(raw.isNotNull() & typed_leaf(leaf, raw).isNull())
                        .alias(f"bad__{leaf.name}"))
        wide = feed.agg(*aggs)
        stack = ", ".join(f"'{l.name}', `sent__{l.name}`, `bad__{l.name}`" for l in typed)
        frames.append(wide.select(F.lit(spec.source).alias("source"),
                                  F.expr(f"stack({len(typed)}, {stack}) as (column, sent, unreadable)")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Expected-result SQL (DuckDB dialect) for the parsing rules, used to test the Spark jobs.
def sql_int(text: str, type_name: str = "INTEGER") -> str:
    t = f"trim({text})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {type_name}) END"


def sql_decimal(text: str) -> str:
    t = f"trim({text})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def sql_money(text: str, strip: str = "$,") -> str:
    cleaned = text
    for ch in strip:
        cleaned = f"replace({cleaned}, '{ch}', '')"
    return sql_decimal(cleaned)


def sql_flag(text: str) -> str:
    w = f"lower(trim({text}))"
    return (f"CASE WHEN {w} IN ('true','t','yes','y','1') THEN true "
            f"WHEN {w} IN ('false','f','no','n','0') THEN false END")


def sql_timestamp(text: str) -> str:
    t = f"trim({text})"
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?"
    return (f"CASE WHEN regexp_full_match({t}, '{pattern}') "
            f"THEN TRY_CAST(replace({t}, 'T', ' ') || '+00' AS TIMESTAMPTZ) END")


def sql_typed(spec: FeedSpec, leaf) -> str:
    raw = f"{spec.root}.{leaf.path}"
    return {"int": sql_int(raw), "long": sql_int(raw, "BIGINT"), "decimal": sql_decimal(raw),
            "money": sql_money(raw, leaf.strip), "flag": sql_flag(raw),
            "timestamp": sql_timestamp(raw)}.get(leaf.kind, raw)


def sql_flatten(spec: FeedSpec) -> str:
    cols = ",\n  ".join(f"{sql_typed(spec, leaf)} AS {leaf.name}" for leaf in spec.leaves)
    return f"SELECT file_name, file_modified_at,\n  {cols}\nFROM {spec.feed_table}"


FLATTEN_USERS_SQL = sql_flatten(USERS)
FLATTEN_CARDS_SQL = sql_flatten(CARDS)
FLATTEN_TRANSACTIONS_SQL = sql_flatten(TRANSACTIONS).replace("transaction.", "\"transaction\".")

PARSE_ID_TEXT_SQL = "SELECT field, text, " + sql_int("text") + """ AS value, count(*) AS occurrences FROM (
  SELECT 'customer_id' AS field, customer.id AS text FROM user_feed
  UNION ALL SELECT 'card_id', card.id FROM card_feed
  UNION ALL SELECT 'card_client_id', card.client_id FROM card_feed
  UNION ALL SELECT 'transaction_id', "transaction".id FROM txn_feed
  UNION ALL SELECT 'client_id', "transaction".client.client_id FROM txn_feed
  UNION ALL SELECT 'txn_card_id', "transaction".client.card_id FROM txn_feed
  UNION ALL SELECT 'merchant_id', "transaction".merchant.merchant_id FROM txn_feed) t
GROUP BY field, text"""

PARSE_CARD_FLAGS_SQL = "SELECT field, text, " + sql_flag("text") + """ AS value, count(*) AS occurrences FROM (
  SELECT 'has_chip' AS field, card.details.has_chip AS text FROM card_feed
  UNION ALL SELECT 'card_on_dark_web', card.security.card_on_dark_web FROM card_feed) t
GROUP BY field, text"""

PARSE_MONEY_TEXT_SQL = ("SELECT field, text, CASE WHEN field = 'credit_limit' THEN " + sql_money("text", "$,%")
                        + " ELSE " + sql_money("text") + """ END AS value, count(*) AS occurrences FROM (
  SELECT 'total_debt' AS field, customer.financial.total_debt AS text FROM user_feed
  UNION ALL SELECT 'yearly_income', customer.financial.yearly_income FROM user_feed
  UNION ALL SELECT 'per_capita_income', customer.financial.per_capita_income FROM user_feed
  UNION ALL SELECT 'credit_limit', card.history.credit_limit FROM card_feed
  UNION ALL SELECT 'amount', "transaction".amount FROM txn_feed) t
WHERE text IS NOT NULL GROUP BY field, text""")
