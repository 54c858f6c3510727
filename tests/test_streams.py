"""The streaming upsert: order of landing, and replayed micro-batches. All records are made up for the test."""

import json
import os

from pyspark.sql import functions as F

from cardstar.sources.landing import drain_available, incremental_ingest, landing_inventory, stream_append, with_file_columns
from cardstar.specs import USERS


def land(base, name, at, rows):
    path = f"{base}/landing/users/2024-03-01/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        json.dump([{"customer": {"id": i, "personal": {"gender": gender, "address": address}}} for i, gender, address in rows], file)
    os.utime(path, (at, at))


def test_file_names_are_read_without_a_pattern(spark, tmp_path):
    base = str(tmp_path)
    land(base, "a b.json", 1_709_258_400, [("1", "F", "x"), ("2", "M", "y")])
    rows = with_file_columns(spark.read.json(f"{base}/landing/users/*/"))
    assert {r.file_name for r in rows.select("file_name").collect()} == {"landing/users/2024-03-01/a%20b.json"}
    assert "regexp" not in rows._jdf.queryExecution().optimizedPlan().toString()  # a search in every row's path is slow
    listed = landing_inventory(spark, f"{base}/landing").select("source", F.col("size_bytes") > 0).collect()
    assert [tuple(r) for r in listed] == [("users", True)]


def test_files_are_listed_in_few_tasks(spark, tmp_path):
    base = str(tmp_path)
    for i in range(60):
        land(base, f"{i}.json", 1_709_258_400 + i, [(f"{i}", "F", "x")])
    rows = incremental_ingest(spark, f"{base}/landing", USERS)
    query = stream_append(rows, f"{base}/table", f"{base}/checkpoint")
    drain_available(query)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 60
    assert spark.read.parquet(f"{base}/table").count() == 60
