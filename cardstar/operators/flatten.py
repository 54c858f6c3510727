"""Flattening of nested landing records into typed bronze rows (one row out per row in)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstar.functions.parse import (
    parse_decimal, parse_flag, parse_int, parse_long, parse_money, parse_timestamp)
from cardstar.specs import CARDS, TRANSACTIONS, USERS, FeedSpec, Leaf

# Columns copied unchanged from a landing row to its bronze row.
CARRIED = ("file_name", "file_modified_at", "run_as_of", "damaged")


def typed_leaf(leaf: Leaf, raw: Column) -> Column:
    """The typed value of one raw leaf according to its kind."""
    if leaf.kind == "int":
        return parse_int(raw)
    if leaf.kind == "long":
        return parse_long(raw)
    if leaf.kind == "decimal":
        return parse_decimal(raw)
    if leaf.kind == "money":
        return parse_money(raw, leaf.strip)
    if leaf.kind == "flag":
        return parse_flag(raw)
    if leaf.kind == "timestamp":
        return parse_timestamp(raw)
    return raw


def raw_leaf(spec: FeedSpec, leaf: Leaf) -> Column:
    return F.col(f"{spec.root}.{leaf.path}")


_TYPED: dict[tuple[str, FeedSpec], list[Column]] = {}


def typed_columns(spec: FeedSpec) -> list[Column]:
    """The typed, renamed column expressions of a feed.

    Expressions are unresolved, so one list serves every frame of the feed; it is
    built once per Spark application, which saves many driver round trips per query.
    """
    from pyspark import SparkContext
    key = (SparkContext.getOrCreate().applicationId, spec)
    if key not in _TYPED:
        _TYPED[key] = [typed_leaf(leaf, raw_leaf(spec, leaf)).alias(leaf.name) for leaf in spec.leaves]
    return _TYPED[key]


def flatten(raw: DataFrame, spec: FeedSpec, carry: tuple[str, ...] = CARRIED) -> DataFrame:
    """Map nested paths to flat, renamed, typed columns in a single projection.

    A null struct gives nulls in its columns; a bad value gives null. Nothing is
    dropped or deduplicated, and no explode is involved, so the result has exactly
    one row per input row and the projection fuses with the scan.
    """
    kept = [F.col(c) for c in carry if c in raw.columns]
    return raw.select(*kept, *typed_columns(spec))


def flatten_users(raw: DataFrame) -> DataFrame:
    return flatten(raw, USERS)


def flatten_cards(raw: DataFrame) -> DataFrame:
    return flatten(raw, CARDS)


def flatten_transactions(raw: DataFrame) -> DataFrame:
    return flatten(raw, TRANSACTIONS)
