"""Conforming bronze rows into silver shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstar.functions.keys import run_stamp
from cardstar.functions.parse import parse_month_year
from cardstar.specs import MERCHANT_COLUMNS, TRANSACTIONS_DATA_COLUMNS, Schedule


def stamp_runs(df: DataFrame, schedule: Schedule = Schedule(),
               landed_col: str = "file_modified_at", out: str = "run_as_of") -> DataFrame:
    """Add the daily run that takes each row's file (first run hour at or after landing)."""
    return df.withColumn(out, run_stamp(F.col(landed_col), schedule.run_hour, schedule.first_run))


def conform_transactions(bronze: DataFrame, stamp_col: str = "run_as_of") -> DataFrame:
    """Silver transaction shape: client_id becomes customer_id, merchant attributes and
    errors are dropped, and the load stamp becomes ``modifiedDate``."""
    return (bronze
            .withColumnRenamed("client_id", "customer_id")
            .withColumn("modifiedDate", F.col(stamp_col))
            .select(*TRANSACTIONS_DATA_COLUMNS))


def merchant_feed(bronze: DataFrame, stamp_col: str = "run_as_of") -> DataFrame:
    """Merchant attribute rows lifted from bronze transactions, with order helpers.

    Taken before the transaction rules, so a transaction that is later dropped still
    supplies its merchant. Rows without a merchant id are left out.
    """
    return (bronze.where(F.col("merchant_id").isNotNull())
            .select(*MERCHANT_COLUMNS, F.col(stamp_col).alias("modifiedDate"),
                    "transaction_date", "transaction_id"))


def conform_cards(cards: DataFrame) -> DataFrame:
    """Card expiry and account-open month/year text become first-of-month dates."""
    return cards.withColumns({
        "expires": parse_month_year(F.col("expires")),
        "acct_open_date": parse_month_year(F.col("acct_open_date")),
    })


def conform_customers(bronze: DataFrame, stamp_col: str = "run_as_of") -> DataFrame:
    """Silver customer shape: the bronze columns plus the load stamp as ``modifiedDate``."""
    return bronze.withColumn("modifiedDate", F.col(stamp_col))
