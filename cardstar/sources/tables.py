"""Appends that check the schema, and tables kept by streaming sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def schema_differences(target: StructType, incoming: StructType) -> list[str]:
    """Columns missing, extra or of another type; column order alone is no difference."""
    want = {f.name: f.dataType for f in target.fields}
    have = {f.name: f.dataType for f in incoming.fields}
    issues = [f"missing {n}" for n in want if n not in have]
    issues += [f"extra {n}" for n in have if n not in want]
    issues += [f"type of {n}: {have[n].simpleString()} for {want[n].simpleString()}"
               for n in want if n in have and have[n] != want[n]]
    return issues


class SchemaMismatch(ValueError):
    """An append whose columns or types differ from the target table's."""


def append_checked(df: DataFrame, path: str, target_schema: StructType) -> None:
    """Append ``df`` to the table at ``path`` only if its schema equals the target's.

    The comparison happens before anything is written, so a refused append leaves
    the table unchanged. Columns are reordered to the target's order.
    """
    issues = schema_differences(target_schema, df.schema)
    if issues:
        raise SchemaMismatch("; ".join(issues))
    df.select(*[f.name for f in target_schema.fields]).write.mode("append").parquet(path)


class KeyedTable:
    """A named table with one row per key, kept by a streaming ``foreachBatch`` sink.

    Rows lie in buckets of their key. A micro-batch writes only the buckets that it touches, to a folder
    of its own, and then points their partitions there. A replayed batch replaces the same keys by the
    same rows, so it changes nothing.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, key: str, buckets: int = 16):
        self.spark, self.name, self.root, self.key, self.buckets = spark, name, root.rstrip("/"), key, buckets

    def rows(self) -> DataFrame | None:
        """All rows; None before the first batch."""
        return self.spark.table(self.name).drop("bucket") if self.spark.catalog.tableExists(self.name) else None

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Put rows, one per key, in place of those of the same keys."""
        bucket = F.pmod(F.hash(self.key), F.lit(self.buckets))
        # Stored first: reading a micro-batch again would repeat the stream's work.
        changes = changes.withColumn("bucket", bucket)
        changes.write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id}")
        new = self.spark.read.schema(changes.schema).parquet(f"{self.root}/changes/batch={batch_id}")
        touched = [b for b, in new.select("bucket").distinct().collect()]  # at most ``buckets``
        if not touched:
            return
        known = set()
        if self.spark.catalog.tableExists(self.name):
            known = {int(x.split("=")[1]) for x, in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
            old = self.spark.table(self.name).where(F.col("bucket").isin(touched))
            new = new.unionByName(old.join(new.select(self.key), self.key, "left_anti"))
        folder = f"{self.root}/batch={batch_id}"
        new.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
        if not known:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes.schema)  # with the bucket
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name.split('.')[0]}")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                           f"PARTITIONED BY (bucket) LOCATION '{self.root}'")
        for b in touched:
            place = f"PARTITION (bucket={b}) {'SET LOCATION' if b in known else 'LOCATION'} '{folder}/bucket={b}'"
            self.spark.sql(f"ALTER TABLE {self.name} {place if b in known else 'ADD ' + place}")
        self.spark.catalog.refreshTable(self.name)
