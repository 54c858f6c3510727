"""Facts of one very frequent key are linked by several tasks."""

from pyspark.sql import functions as F

from cardstar.operators.facts import link_history
from cardstar.operators.scd2 import scd2_history
from cardstar.specs import FACT_LINKS

LINK = next(link for link in FACT_LINKS if link.dimension == "dim_merchants")


def test_frequent_merchant_is_spread(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.shuffle.partitions": "16"}
    before = {key: spark.conf.get(key, None) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        day = lambda n: F.timestamp_add("DAY", n, F.lit("2024-03-01 06:00:00").cast("timestamp"))
        seen = spark.range(400).select((F.col("id") % 200).cast("int").alias("merchant_id"), F.col("id").alias("mcc"),
                                       day((F.col("id") / 200).cast("int")).alias("modifiedDate"))
        facts = spark.range(0, 60_000, 1, 8).select(
            "id", F.when(F.col("id") % 10 < 8, 7).otherwise(F.col("id") % 210).cast("int").alias("merchant_id"),
            day((F.col("id") % 3).cast("int")).alias("modifiedDate"))
        linked = link_history(facts, scd2_history(seen, ["merchant_id"]), LINK, carry={"mcc": "mcc"})
        rows = linked.collect()
        plan = linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in plan
    assert len(rows) == 60_000
    for r in rows:
        known = r.merchant_id < 200
        assert (r.merchant_sk is not None) == known
        assert r.mcc == (r.merchant_id + 200 * (r.modifiedDate.day > 1) if known else None)
