"""Streaming ingest: arrival order across files, restarts and replayed batches."""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leafscore.sources.tables import RAW_PRODUCTS
from leafscore.streaming import ingest_stream

T0 = dt.datetime(2026, 2, 1)


def _write_file(folder, name, lines, start_id):
    # Made-up export lines; each call drops one Parquet file into the landing folder.
    os.makedirs(folder, exist_ok=True)
    rows = {
        "line_id": [start_id + i for i in range(len(lines))],
        "feed_file": [name] * len(lines),
        "line_no": [i + 1 for i in range(len(lines))],
        "source": ["feed"] * len(lines),
        "received_at": [T0 + dt.timedelta(minutes=start_id + i) for i in range(len(lines))],
        "line": lines,
    }
    schema = pa.schema(
        [("line_id", pa.int64()), ("feed_file", pa.string()), ("line_no", pa.int64()), ("source", pa.string()),
         ("received_at", pa.timestamp("us")), ("line", pa.string())]
    )
    pq.write_table(pa.table(rows, schema=schema), f"{folder}/{name}.parquet")


def _codes(df):
    return sorted(r.product_code for r in df.collect())


def test_stream_restart_and_replay(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, store, ckpt = f"{root}/landing", f"{root}/store", f"{root}/ckpt"
    base = spark.createDataFrame([(1, "old", "A", '{"code":"A"}', T0)], RAW_PRODUCTS)
    _write_file(landing, "f1", ['{"code":"A","v":1}', '{"code":"B","v":1}', "{bad", '[1,2]', '{"code":"B","v":2}'], 10)
    ingest_stream.run_to_completion(spark, landing, base, store, ckpt)
    first = ingest_stream.store_contents(spark, base, store)
    assert _codes(first) == ["A", "B"]
    kept_b = first.filter("product_code = 'B'").first().record
    assert '"v":1' in kept_b

    _write_file(landing, "f2", ['{"code":"B","v":3}', '{"code":"C"}', "", '{"code":0}'], 20)
    ingest_stream.run_to_completion(spark, landing, base, store, ckpt)
    second = ingest_stream.store_contents(spark, base, store)
    assert _codes(second) == ["A", "B", "C"]

    quarantine = spark.read.parquet(f"{store}/quarantine")
    assert sorted(r.reason for r in quarantine.collect()) == ["malformed_json", "not_an_object"]

    # A batch replayed after a crash rewrites its own folder and adds nothing.
    lines = spark.read.parquet(f"{landing}/f2.parquet")
    ingest_stream.ingest_batch(store, lines, 1)
    assert _codes(ingest_stream.store_contents(spark, base, store)) == ["A", "B", "C"]
    assert ingest_stream.store_contents(spark, base, store).groupBy("product_code").count().filter(F.col("count") > 1).count() == 0


def test_late_file_with_the_earlier_record_wins(spark):
    # Made-up lines: the file read second holds the record that was received first.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, base = f"{root}/landing", spark.createDataFrame([], RAW_PRODUCTS)
    _write_file(landing, "a", ['{"code":"B","v":"late"}'], 50)
    ingest_stream.run_to_completion(spark, landing, base, f"{root}/store", f"{root}/ckpt")
    _write_file(landing, "b", ['{"code":"B","v":"early"}'], 10)
    found = ingest_stream.run_to_completion(spark, landing, base, f"{root}/store", f"{root}/ckpt").collect()
    assert [(r.product_code, "early" in r.record) for r in found] == [("B", True)]


def test_single_file_and_folder_give_the_same(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = spark.createDataFrame([], RAW_PRODUCTS)
    for name, start in (("x", 10), ("y", 20)):
        _write_file(f"{root}/lines.parquet", name, [f'{{"code":"{name}"}}', '{"code":"same"}'], start)
    spark.read.parquet(f"{root}/lines.parquet").coalesce(1).write.parquet(f"{root}/one")
    (part,) = [f for f in os.listdir(f"{root}/one") if f.endswith(".parquet")]
    results = [
        ingest_stream.run_to_completion(spark, path, base, f"{root}/store{i}", f"{root}/ckpt{i}")
        for i, path in enumerate((f"{root}/lines.parquet", f"{root}/one/{part}"))
    ]
    assert _codes(results[0]) == _codes(results[1]) == ["same", "x", "y"]


def test_a_large_batch_is_dealt_to_more_tasks(spark, scratch, monkeypatch):
    tasks, classify = [], ingest_stream.S.classify_lines

    def counted(lines):
        tasks.append(lines.rdd.getNumPartitions())
        return classify(lines)

    monkeypatch.setattr(ingest_stream.S, "classify_lines", counted)
    monkeypatch.setattr(ingest_stream, "LINES_PER_TASK", 10, raising=False)
    lines = spark.range(0, 200, 1, 4).selectExpr(
        "id as line_id", "'a.jsonl' as feed_file", "id as line_no", "'feed' as source",
        "timestamp_ntz'2026-01-01 00:00:00' as received_at", """'{"code": "' || id || '"}' as line""",
    )
    ingest_stream.ingest_batch(f"{scratch}/store", lines, 0)
    assert tasks == [21]
    assert spark.read.parquet(f"{scratch}/store/raw_stream").count() == 200


def test_a_batch_is_whole_when_its_lines_are_parsed_again_in_another_order(spark, scratch, monkeypatch):
    # Executors may each compute a cached block, and a shuffle hands a task its rows in any order.
    classify = ingest_stream.S.classify_lines

    def reordered(batches):
        for batch in batches:
            yield batch.take(pa.array(random.sample(range(batch.num_rows), batch.num_rows), pa.int64()))

    monkeypatch.setattr(ingest_stream.S, "classify_lines", lambda lines: classify(lines.mapInArrow(reordered, lines.schema)))
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *_: df)
    # Made-up lines: each code is sent twice.
    lines = spark.range(0, 400, 1, 4).selectExpr(
        "id as line_id", "'a.jsonl' as feed_file", "id as line_no", "'feed' as source",
        "timestamp_ntz'2026-01-01 00:00:00' as received_at", """'{"code": "c' || id % 200 || '"}' as line""",
    )
    ingest_stream.ingest_batch(f"{scratch}/store", lines, 0)
    stored = spark.read.parquet(f"{scratch}/store/raw_stream").collect()
    assert sorted(r.line_id for r in stored) == list(range(200))
