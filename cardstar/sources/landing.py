"""Reading landed JSON files, once each, with a declared schema.

A landing folder holds ``<source>/<drop date>/<name>.json`` files, each a JSON array of
nested records. Schemas are always declared (no inference, no drift), undeclared
fields are dropped and missing ones read as null. The file source's own metadata
supplies each row's landing path and modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from cardstar.session import few_listing_tasks
from cardstar.specs import FeedSpec


def landing_glob(landing_root: str, spec: FeedSpec) -> str:
    return f"{landing_root.rstrip('/')}/{spec.source}/*/"


def with_file_columns(df: DataFrame, path_segments: int = 4) -> DataFrame:
    """Add ``file_name`` (the last ``path_segments`` segments of the file path, e.g.
    ``landing/users/2024-03-01/users-1.json``) and ``file_modified_at``."""
    return df.select(
        F.substring_index("_metadata.file_path", "/", -path_segments).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        *df.columns)


def incremental_ingest(spark: SparkSession, landing_root: str, spec: FeedSpec, multiline: bool = True,
                       max_files_per_trigger: int | None = None, keep_damaged: bool = False,
                       max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of the records of files no earlier run of the same checkpoint has taken.

    Duplicate records are kept. Files are tracked by path, so a re-upload needs a new
    name. Multi-line JSON cannot be split, so each file is one task; JSON Lines
    (``multiline=False``) splits large files across tasks. A micro-batch takes whole files, up to a
    number of files or of bytes, and at least one.

    A file that arrives cut off gives no records. With ``keep_damaged`` it gives rows that
    are marked ``damaged`` instead, so that the file can be reported and sent again.
    """
    schema, broken = spec.raw_schema(), "_corrupt_record"
    # A micro-batch is listed file by file, in the session that made the stream and while it runs.
    reader = few_listing_tasks(spark).readStream.option("multiLine", multiline)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if not keep_damaged:
        return with_file_columns(reader.schema(schema).option("mode", "DROPMALFORMED").json(landing_glob(landing_root, spec)))
    rows = (reader.schema(StructType([*schema.fields, StructField(broken, StringType())]))
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", broken).json(landing_glob(landing_root, spec)))
    return with_file_columns(rows).withColumn("damaged", F.col(broken).isNotNull()).drop(broken)


def stream_append(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  query_name: str | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append each micro-batch to a Parquet table exactly once.

    The file sink commits every batch in its own metadata log, so a batch that is
    re-run after a failure is skipped and files of an uncommitted attempt are never
    visible to readers of ``path``.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def drain_available(query: StreamingQuery) -> int:
    """Wait for an ``availableNow`` query to take everything that has landed and stop;
    return the number of rows it appended."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)


def periodic_ingest(stream: DataFrame, path: str, checkpoint: str, interval: str = "1 minute",
                    query_name: str | None = None) -> StreamingQuery:
    """A standing ingestion that checks for new files every ``interval``."""
    return stream_append(stream, path, checkpoint, {"processingTime": interval}, query_name)


def table_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stream of rows newly appended to a Parquet table written by :func:`stream_append`."""
    return few_listing_tasks(spark).readStream.schema(schema).parquet(path)


def landing_inventory(spark: SparkSession, landing_root: str, path_segments: int = 4) -> DataFrame:
    """Listing of landed files (source, file_name, modified_at, size_bytes).

    Uses the binary-file source with only its metadata columns selected, so file
    contents are never read. Like every Spark file source it skips zero-length files;
    use the upstream inventory where empty uploads must be counted.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
               .load(landing_root.rstrip("/")).select("path", "modificationTime", "length"))
    name = F.substring_index("path", "/", -path_segments)
    return listing.select(F.split(name, "/").getItem(1).alias("source"), name.alias("file_name"),
                          F.col("modificationTime").alias("modified_at"),
                          F.col("length").alias("size_bytes"))
