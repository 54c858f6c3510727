"""SCD1 and SCD2 rules on small tables, including the incremental-vs-one-pass law."""

import datetime as dt

from pyspark.sql import functions as F

from cardstar.operators.scd1 import latest_per_key, scd1_upsert
from cardstar.operators.scd2 import scd2_apply, scd2_changes, scd2_history, scd2_initial

T0 = dt.datetime(2024, 3, 1, 6)
T1 = dt.datetime(2024, 3, 2, 6)
SCHEMA = "id int, city string, seq int"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_scd2_cases(spark):
    target_rows = [(1, "A", 1), (2, "A", 1), (3, "A", 1), (4, None, 1), (5, None, 1), (6, "A", 2), (7, "A", 2),
                   (8, "A", 1), (9, "A", 1)]
    source_rows = [(1, "B", 2), (2, "A", 2), (3, None, 2), (4, "B", 2), (5, None, 2), (6, "B", 2), (7, "B", 1),
                   (8, "B", None), (10, "B", 2)]
    target = scd2_initial(spark.createDataFrame(target_rows, SCHEMA), ["id"], T0)
    source = spark.createDataFrame(source_rows, SCHEMA)
    out = scd2_apply(target, source, ["id"], T1, "seq")
    rows = out.collect()
    assert len(rows) == 13
    assert sum(r.is_active for r in rows) == 10
    closed = sorted(r.id for r in rows if not r.is_active)
    assert closed == [1, 3, 4]
    active = {r.id: (r.city, r.seq) for r in rows if r.is_active}
    assert active[1] == ("B", 2) and active[2] == ("A", 1) and active[3] == (None, 2)
    assert active[4] == ("B", 2) and active[5] == (None, 1) and active[6] == ("A", 2)
    assert active[7] == ("A", 2) and active[8] == ("A", 1) and active[9] == ("A", 1) and active[10] == ("B", 2)
    for r in rows:
        if not r.is_active:
            assert r.end_date == T1
    # a key's intervals abut and surrogate keys are unique
    assert len({r.surrogate_key for r in rows}) == 13
    again = scd2_apply(out, source, ["id"], T1, "seq")
    assert _rows(again) == _rows(out)


def test_scd2_takes_one_source_row_per_key(spark):
    source = spark.createDataFrame([(1, "B", 2), (1, "C", 3), (1, "D", 3), (None, "X", 3)], SCHEMA)
    first = scd2_apply(None, source, ["id"], T0, "seq")
    assert [(r.id, r.city, r.is_active) for r in first.collect()] == [(1, "D", True)]
    target = scd2_initial(spark.createDataFrame([(1, "A", 1)], SCHEMA), ["id"], T0)
    out = scd2_apply(target, source, ["id"], T1, "seq")
    assert _rows(out.select("id", "city", "is_active")) == [(1, "A", False), (1, "D", True)]


def test_scd2_changes_lists_columns(spark):
    dim = scd2_initial(spark.createDataFrame([(1, "A", "x", 1)], "id int, city string, z string, seq int"), ["id"], T0)
    src = spark.createDataFrame([(1, "B", None, 2)], "id int, city string, z string, seq int")
    got = scd2_changes(dim, src, ["id"], "seq").collect()
    assert got[0].changed_columns == ["city", "z"]


def test_history_equals_run_by_run(spark):
    # per-run source rows of three keys over four loads, including A, B, A and nulls
    runs = [T0 + dt.timedelta(days=i) for i in range(4)]
    per_run = [
        [(1, "A"), (2, None), (3, "X")],
        [(1, "B"), (2, None)],
        [(1, "A"), (2, "Q"), (3, "X")],
        [(2, None), (4, "N")],
    ]
    schema = "id int, city string, modifiedDate timestamp"
    dim = None
    current = None
    all_rows = []
    for as_of, rows in zip(runs, per_run):
        batch = spark.createDataFrame([(k, c, as_of) for k, c in rows], schema)
        all_rows += [(k, c, as_of) for k, c in rows]
        current = scd1_upsert(current, batch, ["id"], "modifiedDate")
        dim = scd2_apply(dim, current, ["id"], as_of)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    one_pass = scd2_history(spark.createDataFrame(all_rows, schema), ["id"])
    cols = ["surrogate_key", "id", "city", "modifiedDate", "is_active", "start_date", "end_date"]
    assert _rows(dim.select(*cols)) == _rows(one_pass.select(*cols))


def test_scd1_rules(spark):
    schema = "id int, v string, seq int, tb int"
    current = spark.createDataFrame([(1, "a", 5, 0), (2, "b", 5, 0)], schema).drop("tb")
    changes = spark.createDataFrame([(1, None, 6, 0), (2, "old", 4, 0), (3, "x", 1, 1), (3, "y", 1, 2)], schema)
    out = {r.id: (r.v, r.seq) for r in scd1_upsert(current, changes, ["id"], "seq", ["tb"]).collect()}
    assert out == {1: (None, 6), 2: ("b", 5), 3: ("y", 1)}


def test_latest_per_key_nulls_lowest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 3, "b"), (1, 3, None), (2, None, None)], "k int, o int, v string")
    got = {r.k: (r.o, r.v, r.n) for r in latest_per_key(df, ["k"], ["o", "v"], count_as="n").collect()}
    assert got == {1: (3, "b", 3), 2: (None, None, 1)}


def test_no_python_udf_or_cartesian_in_plans(spark):
    dim = scd2_initial(spark.createDataFrame([(1, "A", 1)], SCHEMA), ["id"], T0)
    out = scd2_apply(dim, spark.createDataFrame([(1, "B", 2)], SCHEMA), ["id"], T1, "seq")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_star_carry_equals_surrogate_key_join(spark, data_dir):
    from cardstar.plans.history import Warehouse
    wh = Warehouse(spark, f"{data_dir}/sf0.01")
    cols = list(wh.star_transactions.columns)
    carried = wh.star_transactions.select(*cols)
    joined = wh.star_by_surrogate_keys().select(*cols)
    assert carried.exceptAll(joined).count() == 0
    assert joined.exceptAll(carried).count() == 0


def test_expire_and_new_versions_partition_apply(spark):
    from cardstar.operators.scd2 import scd2_expire, scd2_new_versions
    target = scd2_initial(spark.createDataFrame([(1, "A", 1), (2, "A", 1)], SCHEMA), ["id"], T0)
    source = spark.createDataFrame([(1, "B", 2), (2, "A", 2), (3, "C", 1)], SCHEMA)
    old = scd2_expire(target, source, ["id"], T1, "seq").collect()
    new = scd2_new_versions(target, source, ["id"], T1, "seq").collect()
    assert sorted((r.id, r.is_active) for r in old) == [(1, False), (2, True)]
    assert sorted(r.id for r in new) == [1, 3]
    whole = scd2_apply(target, source, ["id"], T1, "seq")
    assert whole.count() == len(old) + len(new)
    # The load is replayed on its own result: nothing is new, and no version is lost.
    again = scd2_expire(whole, source, ["id"], T1, "seq")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, whole.select(*again.columns).collect()))
    assert scd2_new_versions(whole, source, ["id"], T1, "seq").count() == 0


def test_dedupe_within_batches_only(spark):
    from cardstar.operators.scd1 import dedupe_by_key
    df = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (1, 2, "c")], "k int, batch int, v string")
    got = sorted(tuple(r) for r in dedupe_by_key(df, ["k"], ["v"], batch_col="batch").collect())
    assert got == [(1, 1, "b"), (1, 2, "c")]


def test_appended_count_observes_the_write(spark, tmp_path):
    from cardstar.operators.quality import appended_count
    df, observed = appended_count(spark.range(17))
    df.write.parquet(str(tmp_path / "t"))
    assert observed.get["rows"] == 17


def test_initial_load_created_once(spark, data_dir, tmp_path):
    from cardstar.jobs.gold import scd2_initial_load
    from cardstar.sources.catalog import NamedTable
    target = NamedTable(spark, "initial_test.dim_customers", str(tmp_path))
    first = scd2_initial_load(spark, f"{data_dir}/sf0.01", table=target)
    n = first.count()
    again = scd2_initial_load(spark, f"{data_dir}/sf0.01", table=target)
    assert again.count() == n and n > 0
    assert again.where("is_active").count() == n
    assert again.select("surrogate_key").distinct().count() == n
