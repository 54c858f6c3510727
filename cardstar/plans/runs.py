"""The daily run calendar derived from the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.functions.keys import run_stamp
from cardstar.session import use_utc
from cardstar.specs import Schedule


def run_calendar(landed: DataFrame, landed_col: str, schedule: Schedule = Schedule()) -> DataFrame:
    """One row per daily run, from the first scheduled run to the run that takes the
    last landed file, every day included (``run_as_of``)."""
    last = landed.agg(F.max(run_stamp(F.col(landed_col), schedule.run_hour, schedule.first_run))
                      .alias("last_run"))
    first = F.to_timestamp(F.lit(schedule.first_run))
    return last.select(F.explode(F.sequence(first, F.greatest(first, F.col("last_run")),
                                            F.expr("INTERVAL 1 DAY"))).alias("run_as_of"))


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The listing of landed files, ``feed_files``."""
    return use_utc(spark).read.parquet(f"{folder.rstrip('/')}/feed_files.parquet")
