"""Named row rules: filtering and per-rule metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstar.specs import RuleSet


def _passes(predicate: str) -> Column:
    # A rule that evaluates to null counts as failed.
    return F.coalesce(F.expr(predicate), F.lit(False))


def passes_all(rules: RuleSet) -> Column:
    result = F.lit(True)
    for _, predicate in rules.rules:
        result = result & _passes(predicate)
    return result


def drop_invalid(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Keep the rows that pass every rule; the conjunction pushes down to the scan."""
    return df.where(passes_all(rules))


def rule_metrics(df: DataFrame, rules: RuleSet, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Rows checked and failed per rule, plus the rule ``any``, in one aggregation.

    Output columns: ``group_cols``, table_name, rule, checked, failed. A row failing
    two rules counts under both and once under ``any``.
    """
    aggs = [F.count(F.lit(1)).alias("checked")]
    for name, predicate in rules.rules:
        aggs.append(F.count_if(~_passes(predicate)).alias(f"failed__{name}"))
    aggs.append(F.count_if(~passes_all(rules)).alias("failed__any"))
    wide = df.groupBy(*group_cols).agg(*aggs)
    names = [name for name, _ in rules.rules] + ["any"]
    stack = ", ".join(f"'{n}', `failed__{n}`" for n in names)
    return wide.select(*group_cols, F.lit(rules.table).alias("table_name"), "checked",
                       F.expr(f"stack({len(names)}, {stack}) as (rule, failed)"))


def appended_count(df: DataFrame, name: str = "appended"):
    """Count the rows a write appends without a second pass: returns the frame to
    write and an ``Observation`` whose ``get["rows"]`` is set once the write ran."""
    from pyspark.sql import Observation
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation
