"""Unseen facts are found without shuffling the ids of the whole stored fact."""

from cardstar.operators.facts import insert_new_facts


def test_small_batch_against_large_fact(spark, tmp_path):
    spark.range(0, 200_000, 1, 4).withColumnRenamed("id", "transaction_id").write.parquet(f"{tmp_path}/fact")
    ids = [5, 5, 199_999, 200_000, 200_001, 200_001, None]
    spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "transaction_id long, n int").write.parquet(f"{tmp_path}/batch")
    new = insert_new_facts(spark.read.parquet(f"{tmp_path}/fact"), spark.read.parquet(f"{tmp_path}/batch"))
    # An id that the batch repeats is kept as often as it occurs; a null id equals no stored one.
    assert sorted(r.n for r in new.collect()) == [3, 4, 5, 6]
    # The stored ids meet only the batch's own before anything is counted or shuffled by id.
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("LeftSemi")
