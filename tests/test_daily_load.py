"""The daily incremental load and the one-pass rebuild give the same warehouse.

The landed records below are made up for the test: a few customers, cards and
transactions over three drops, with a broken id, a repeated record, a changed
customer, a card whose holder lands a day later, a moved merchant and a resent
transaction id.
"""

import datetime as dt
import json
import os
import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from cardstar.plans.history import Warehouse
from cardstar.sources.catalog import NamedTable, create_if_absent
from cardstar.specs import FEEDS


def user(i, score, gender="F"):
    return {"customer": {"id": i, "personal": {"address": "1 Elm", "birth_month": "4", "birth_year": "1980",
                                               "gender": gender, "current_age": "44", "retirement_age": "67"},
                         "financial": {"credit_score": score, "num_credit_cards": "1", "total_debt": "$1,000",
                                       "yearly_income": "$50,000", "per_capita_income": "$20,000"},
                         "location": {"latitude": "40.7", "longitude": "-74.0"}}}


def card(i, client, limit="$5,000", web="No"):
    return {"card": {"id": i, "client_id": client,
                     "details": {"card_brand": "Visa", "card_type": "Debit", "card_number": "4000123412341234",
                                 "expires": "12/2027", "cvv": "047", "has_chip": "YES"},
                     "history": {"num_cards_issued": "1", "credit_limit": limit, "acct_open_date": "3/19",
                                 "year_pin_last_changed": "2020"},
                     "security": {"card_on_dark_web": web}}}


def txn(i, client, card_id, merchant, city, amount, date="2024-02-28 10:00:00"):
    return {"transaction": {"id": i, "date": date, "amount": amount,
                            "client": {"client_id": client, "card_id": card_id, "use_chip": "Chip Transaction"},
                            "merchant": {"merchant_id": merchant, "city": city, "state": "VT", "zip": "05663",
                                         "mcc": "5411"},
                            "errors": None}}


DROPS = {
    dt.datetime(2024, 3, 1, 2, 0): {
        "users": [user("1", "700"), user("1", "700"), user("0002", "650"), user("abc", "600")],
        "cards": [card("10", "1"), card("11", "2"), card("12", "4")],
        "transactions": [txn("100", "1", "10", "500", "Northfield", "$10.00"),
                         txn("101", "4", "12", "501", "Eastbrook", "$-5.00"),
                         txn("102", "2", None, "502", "ONLINE", "$7.50"),
                         txn("103", "2", "11", "500", "Northfield", "$1,204.50", "2024-02-28 11:00:00")],
    },
    dt.datetime(2024, 3, 2, 2, 30): {
        "users": [user("1", "720"), user("2", "650"), user("4", "580", None)],
        "cards": [card("10", "1", "$6,000"), card("13", "99", web="YES")],
        "transactions": [txn("100", "1", "10", "500", "Northfield", "$99.00"),
                         txn("104", "1", "10", "500", "NORTHFIELD", "$3.00", "2024-03-01 09:00:00"),
                         txn("105", "4", "12", "501", "Eastbrook", "(5.00)", "2024-03-01 10:00:00"),
                         txn("105", "4", "12", "501", "Eastbrook", "(5.00)", "2024-03-01 10:00:00")],
    },
    dt.datetime(2024, 3, 3, 7, 0): {
        "users": [user("4", "580", "M")],
        "cards": [card("12", "4", web="YES")],
        "transactions": [txn("106", "99", "13", "503", "Westfield", "$20.00", "2024-03-02 12:00:00")],
    },
}


def _land(base, landed_at, source, rows, n):
    day = landed_at.date().isoformat()
    name = f"landing/{source}/{day}/{source}-{n}.json"
    path = os.path.join(base, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        json.dump(rows, fh)
    stamp = landed_at.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))
    return name


def _sorted(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


RUNS = [dt.datetime(2024, 3, day, 6) for day in range(1, 5)]
TABLES = ("customers_data", "cards_data", "merchants_data", "dim_customers", "dim_cards", "dim_merchants",
          "transactions_data", "fact_transactions")


def _land_until(base, run, feeds):
    """Land the drops of one run's day; ``feeds`` gathers their records."""
    for landed_at, drop in DROPS.items():
        if run - dt.timedelta(days=1) < landed_at <= run:
            for source, rows in drop.items():
                name = _land(base, landed_at, source, rows, landed_at.day)
                feeds[source] += [(name, landed_at, r) for r in rows]


def _one_pass(spark, folder, feeds):
    """The warehouse rebuilt in one pass from the same records as tables."""
    for spec in FEEDS:
        rows = [(name, at, json.dumps(r)) for name, at, r in feeds[spec.source]]
        df = spark.createDataFrame(rows, "file_name string, file_modified_at timestamp, j string")
        df = df.select("file_name", "file_modified_at", F.from_json("j", spec.raw_schema()).alias("r")).select(
            "file_name", "file_modified_at", f"r.{spec.root}")
        df.write.parquet(f"{folder}/{spec.feed_table}.parquet")
    return Warehouse(spark, folder)


def _contents(tables, columns):
    return {name: _sorted(tables(name), columns[name]) for name in TABLES}


def test_leftovers_are_no_table(spark, tmp_path):
    rows = spark.range(3)
    table = NamedTable(spark, "leftover_test.numbers", str(tmp_path))
    rows.write.parquet(f"{table.folder}/run=first/part=current")  # a first write that stopped before the table was made
    assert table.rows() is None
    assert create_if_absent(table, spark.range(5)) and not create_if_absent(table, spark.range(9))
    assert table.rows().count() == 5
