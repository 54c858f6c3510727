"""Reports on the landing zone: files that yielded nothing, late files, daily volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstar.plans.history import read_table
from cardstar.plans.runs import landed_files
from cardstar.session import use_utc
from cardstar.specs import FEEDS


def records_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Records per landed file of every feed (source, file_name, records)."""
    frames = [read_table(use_utc(spark), folder, spec.feed_table).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("records")).withColumn("source", F.lit(spec.source))
              for spec in FEEDS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def empty_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that yielded no record in their source's feed, to re-request them."""
    files = landed_files(spark, folder)
    counts = records_per_file(spark, folder).select("source", "file_name")
    return files.join(counts, ["source", "file_name"], "left_anti").select(
        "file_name", "source", "modified_at", "size_bytes")


def drop_date(file_name: F.Column) -> F.Column:
    """The drop date named by a landing path: the segment after the source folder."""
    return F.to_date(F.regexp_extract(file_name, r"^[^/]*/[^/]*/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))


def late_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed on a later UTC day than the drop date in their path."""
    files = landed_files(spark, folder).withColumn("drop_date", drop_date(F.col("file_name")))
    days = F.datediff(F.to_date("modified_at"), F.col("drop_date"))
    return (files.where(days > 0)
            .select("file_name", "source", "drop_date", "modified_at", days.cast("int").alias("days_late")))


def daily_landing_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes, records and empty files landed per source and UTC day."""
    files = landed_files(spark, folder)
    counts = records_per_file(spark, folder)
    j = files.join(counts, ["source", "file_name"], "left")
    return j.groupBy("source", F.to_date("modified_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        F.count_if(F.col("records").isNull()).alias("empty_files"))


# Expected-result SQL (DuckDB dialect, over views named as the landed tables) used in tests.
EMPTY_LANDED_FILES_SQL = """
SELECT f.file_name, f.source, f.modified_at, f.size_bytes
FROM feed_files f
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT file_name, 'users' AS source FROM user_feed
                 UNION ALL SELECT file_name, 'cards' FROM card_feed
                 UNION ALL SELECT file_name, 'transactions' FROM txn_feed) r
  WHERE r.file_name = f.file_name AND r.source = f.source)
"""

LATE_LANDING_FILES_SQL = """
SELECT file_name, source, CAST(regexp_extract(file_name, '^[^/]*/[^/]*/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE)
         AS drop_date,
       modified_at,
       CAST(CAST(modified_at AS DATE) - CAST(regexp_extract(file_name, '^[^/]*/[^/]*/([0-9-]{10})/', 1) AS DATE)
            AS INTEGER) AS days_late
FROM feed_files
WHERE CAST(modified_at AS DATE) > CAST(regexp_extract(file_name, '^[^/]*/[^/]*/([0-9-]{10})/', 1) AS DATE)
"""

DAILY_LANDING_VOLUME_SQL = """
WITH r AS (SELECT file_name, 'users' AS source, count(*) AS n FROM user_feed GROUP BY 1
           UNION ALL SELECT file_name, 'cards', count(*) FROM card_feed GROUP BY 1
           UNION ALL SELECT file_name, 'transactions', count(*) FROM txn_feed GROUP BY 1)
SELECT f.source, CAST(f.modified_at AS DATE) AS landing_date, count(*) AS files,
       CAST(sum(f.size_bytes) AS BIGINT) AS bytes, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS records,
       count(*) FILTER (WHERE r.n IS NULL) AS empty_files
FROM feed_files f LEFT JOIN r ON r.file_name = f.file_name AND r.source = f.source
GROUP BY 1, 2
"""
