"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstar.session import fresh_folder


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The result no longer depends on the work that made it, so a lost executor costs
    one read, and Spark knows its true size. The files go when the application ends.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder, compression=compression)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    taken = {x.lower() for x in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
