import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ticketlens.operators import classify as C
from ticketlens.streaming import requests as ST

HEADER = list(ST.FILE_COLUMNS)


def write_file(folder, name, rows):
    d = os.path.join(folder, f"source_file={name}")
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, "part-0.csv"), "w", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_ALL)
        w.writerow(HEADER)
        w.writerows([["\\N" if v is None else v for v in row] for row in rows])


# Made-up requests for the test; one text has a comma inside quotes and one date is not a date.
FILE_A = [
    ["1", "9001", "2025-01-03T18:48:42.000", "WTR", "Hydrant Running", 'water "gushing", hydrant', "EASTMOOR", "41.1", "-72.7"],
    ["2", "9002", "not a date", "PRK", " tree limb down", "dead tree", "", "x", "-72.8"],
]
FILE_B = [
    ["1", "9003", "2025-01-04T10:00:00.000", "PSD", "", "loud music", "NORTHBANK", "41.2", "-72.9"],
    ["2", "9001", "2025-01-03T18:48:42.000", "WTR", "Hydrant Running", 'water "gushing", hydrant', "EASTMOOR", "41.1", "-72.7"],
]


def test_stream_equals_batch_across_restart(spark):
    base = tempfile.mkdtemp(prefix="tl-stream-")
    folder, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/checkpoint"
    write_file(folder, "f_000.csv", FILE_A)
    ST.stream_append(ST.stream_requests(spark, folder, 1), out, ckpt)
    write_file(folder, "f_001.csv", FILE_B)
    ST.stream_append(ST.stream_requests(spark, folder, 1), out, ckpt)
    ST.stream_append(ST.stream_requests(spark, folder, 1), out, ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*ST.read_requests(spark, folder).columns).collect())
    want = sorted(tuple(r) for r in ST.read_requests(spark, folder).collect())
    assert got == want and len(got) == 4
    rows = {(r.source_file, r.line_no): r for r in ST.read_requests(spark, folder).collect()}
    first = rows[("f_000.csv", 1)]
    assert first.problem_detail == 'water "gushing", hydrant' and first.latitude == 41.1
    second = rows[("f_000.csv", 2)]
    assert second.created_date is None and second.latitude is None and second.problem == " tree limb down"
    assert second.borough == "" and rows[("f_001.csv", 1)].problem == ""


def test_local_checkpoints_start_no_process_per_file(spark):
    folder = tempfile.mkdtemp(prefix="tl-stream-")
    with ST.light_checkpoints(spark, f"{folder}/checkpoint"):
        writers = spark._jvm.org.apache.spark.sql.execution.streaming.checkpointing.CheckpointFileManager
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        writer = writers.create(path, spark._jsparkSession.sessionState().newHadoopConf())
        assert writer.getClass().getSimpleName() == "FileSystemBasedCheckpointFileManager"
    assert spark.conf.get(ST.CHECKPOINT_WRITER, None) is None
    spark.conf.set(ST.CHECKPOINT_WRITER, "named.by.the.Session")
    try:
        with ST.light_checkpoints(spark, f"{folder}/checkpoint"):
            assert spark.conf.get(ST.CHECKPOINT_WRITER) == "named.by.the.Session"
    finally:
        spark.conf.unset(ST.CHECKPOINT_WRITER)


def test_listing_many_files_takes_few_tasks(spark):
    base = tempfile.mkdtemp(prefix="tl-stream-")
    folder, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/checkpoint"
    for i in range(40):
        write_file(folder, f"f_{i:03d}.csv", FILE_A)
    jobs = spark.sparkContext.statusTracker()
    before = set(jobs.getJobIdsForGroup(None))
    stream = ST.stream_requests(spark, folder, max_bytes=1_000_000)
    query = ST.stream_append(stream, out, ckpt)
    listed = set(jobs.getJobIdsForGroup(None)) - before
    stages = [s for job in {*listed, *jobs.getJobIdsForGroup(str(query.runId))} for s in jobs.getJobInfo(job).stageIds]
    assert listed and max(jobs.getStageInfo(s).numTasks for s in stages) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(out).count() == 80
    assert spark.conf.get(ST.LISTING_TASKS) == "10000"


def test_stream_classify_matches_batch(spark):
    rows = [(f"k{i}", "AB"[i % 2], ["rat", "mouse"] if i % 2 == 0 else ["heat", "cold"]) for i in range(40)]
    train = spark.createDataFrame(rows, "unique_key string, label_canonical string, tokens array<string>")
    model = C.train_classifier(train, num_features=32, min_doc_freq=1, max_iter=10)
    base = tempfile.mkdtemp(prefix="tl-stream-")
    folder, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/checkpoint"
    write_file(folder, "f_000.csv", [["1", "1", "2025-01-01T00:00:00.000", "A", "X", "rat mouse", "B", "1", "2"],
                                     ["2", "2", "2025-01-01T00:00:00.000", "A", None, "cold heat", "B", "1", "2"]])
    stream = ST.stream_classify(ST.stream_requests(spark, folder), model, {}, [], {})
    ST.stream_append(stream, out, ckpt)
    got = {r.unique_key: r for r in spark.read.parquet(out).collect()}
    batch = ST.read_requests(spark, folder).withColumn("tokens", F.split("problem_detail", " "))
    want = {r.unique_key: r for r in C.classify(model, batch).collect()}
    assert got.keys() == {"1", "2"}
    for k in got:
        assert got[k].predicted_category == want[k].predicted_category
        assert got[k].confidence == pytest.approx(want[k].confidence)
    unlabeled = fresh = tempfile.mkdtemp(prefix="tl-stream-")
    ST.stream_append(ST.stream_score_unlabeled(ST.stream_requests(spark, folder), model), f"{fresh}/o", f"{unlabeled}/c")
    for r in spark.read.parquet(f"{fresh}/o").collect():
        assert abs(sum(r.probability) - 1) < 1e-9 and r.prediction == r.probability.index(max(r.probability))


def test_small_files_share_a_batch(spark):
    base = tempfile.mkdtemp(prefix="tl-stream-")
    folder, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/checkpoint"
    write_file(folder, "f_000.csv", FILE_A)
    write_file(folder, "f_001.csv", FILE_B)
    query = ST.stream_append(ST.stream_requests(spark, folder, max_bytes=1_000_000), out, ckpt)
    assert [p["batchId"] for p in query.recentProgress if p["numInputRows"]] == [0]
    assert spark.read.parquet(out).count() == 4


def test_interval_trigger_appends_until_stopped(spark):
    base = tempfile.mkdtemp(prefix="tl-stream-")
    folder, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/checkpoint"
    write_file(folder, "f_000.csv", FILE_A)
    query = ST.stream_append(ST.stream_requests(spark, folder, 1), out, ckpt, trigger="interval", interval="1 second")
    try:
        query.processAllAvailable()
        write_file(folder, "f_001.csv", FILE_B)
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(out).count() == 4


def test_flat_folder_takes_file_names(spark):
    import os

    base = tempfile.mkdtemp(prefix="tl-stream-")
    folder, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/checkpoint"
    os.makedirs(folder)
    for name, rows in (("f_000.csv", FILE_A), ("f_001.csv", FILE_B)):
        with open(os.path.join(folder, name), "w", newline="") as fh:
            w = csv.writer(fh, quoting=csv.QUOTE_ALL)
            w.writerow(HEADER)
            w.writerows(rows)
    ST.stream_append(ST.stream_requests(spark, folder, 1, layout="flat"), out, ckpt)
    got = sorted((r.source_file, r.line_no, r.unique_key) for r in spark.read.parquet(out).collect())
    assert got == [("f_000.csv", 1, "9001"), ("f_000.csv", 2, "9002"), ("f_001.csv", 1, "9003"), ("f_001.csv", 2, "9001")]
    batch = sorted((r.source_file, r.line_no, r.unique_key) for r in ST.read_requests(spark, folder, layout="flat").collect())
    assert batch == got
