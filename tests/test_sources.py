"""Loader laws and batch merges: replays change nothing, runs resume."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from usagepulse.plans.repository import load_repository_tables
from usagepulse.sources import merge
from usagepulse.sources.loader import load_relation
from usagepulse.sources.merge import merge_batches, merged_batches
from usagepulse.sources.repository import read_relation
from usagepulse.sources.schemas import SCHEMAS


def test_loader_accounts_for_every_row_and_reruns_the_same(spark, odd):
    out = tempfile.mkdtemp(prefix="load-")
    report = {r.table: r for r in load_repository_tables(spark, odd, out).collect()}
    assert set(report) == set(SCHEMAS)
    for name, r in report.items():
        assert r.rows_read == r.rows_loaded + r.rows_quarantined + r.repeats_dropped, name
        assert r.rows_read == read_relation(spark, odd, name).count()
        distinct_ids = read_relation(spark, odd, name).where(F.col("id").isNotNull()).select(
            "id").distinct().count()
        clean = read_relation(spark, f"{out}/clean", name)
        assert clean.count() == clean.select("id").distinct().count() == r.rows_loaded
        assert r.rows_loaded <= distinct_ids
    first = rows_of_spark(read_relation(spark, f"{out}/clean", "http_requests"))
    load_repository_tables(spark, odd, out).collect()
    assert rows_of_spark(read_relation(spark, f"{out}/clean", "http_requests")) == first


def test_merge_latest_batch_wins_and_replays_are_skipped(spark, sf001):
    events = read_relation(spark, sf001, "historical_events")
    path = tempfile.mkdtemp(prefix="merge-")
    first = events.where(F.col("id") % 2 == 0)
    changed = events.where(F.col("id") % 10 == 0).withColumn(
        "hist_actor_user_id", F.lit(-1).cast("long"))
    second = events.where(F.col("id") % 2 == 1).unionByName(changed)
    merge_batches(spark, [(0, first), (1, second)], path, ids_per_bucket=500)
    table = merge_batches(spark, [(0, first)], path, ids_per_bucket=500)
    assert merged_batches(spark, path) == {0, 1}
    got = {r.id: r.hist_actor_user_id for r in table.collect()}
    want = {r.id: (-1 if r.id % 10 == 0 else r.hist_actor_user_id)
            for r in events.dropDuplicates(["id"]).collect()}
    assert got == want


def test_merge_resumes_with_the_next_batch(spark, sf001):
    requests = read_relation(spark, sf001, "http_requests")
    path = tempfile.mkdtemp(prefix="merge-")
    parts = [(k, requests.where(F.col("id") % 3 == k)) for k in range(3)]
    merge_batches(spark, parts[:2], path, ids_per_bucket=700)
    table = merge_batches(spark, parts, path, ids_per_bucket=700)
    assert rows_of_spark(table) == rows_of_spark(requests.distinct())


def test_merge_rewrites_a_range_once_for_all_batches(spark, sf001):
    rows = read_relation(spark, sf001, "historical_events")
    path = tempfile.mkdtemp(prefix="merge-")
    # ids of every range are in every batch
    parts = [(k, rows.where(F.col("id") % 4 == k)) for k in range(4)]
    written = []
    table = merge_batches(spark, ((k, part) for k, part in parts if not written.append(
        os.path.exists(f"{path}/data"))), path, ids_per_bucket=500)
    assert written == [False] * 4
    assert rows_of_spark(table) == rows_of_spark(rows.distinct())


def test_merge_takes_up_batches_that_a_stopped_run_stored(spark, sf001):
    rows = read_relation(spark, sf001, "historical_events").distinct()
    path = tempfile.mkdtemp(prefix="merge-")
    parts = [(k, rows.where(F.col("id") % 3 == k)) for k in range(3)]

    def stopping():
        yield from parts[:2]
        raise RuntimeError

    with pytest.raises(RuntimeError):
        merge_batches(spark, stopping(), path, ids_per_bucket=500)
    assert merged_batches(spark, path) == {0, 1}
    table = merge_batches(spark, parts, path, ids_per_bucket=500)
    assert rows_of_spark(table) == rows_of_spark(rows)


def test_merge_takes_batches_in_any_order(spark, sf001):
    rows = read_relation(spark, sf001, "http_requests").dropDuplicates(["id"])
    path = tempfile.mkdtemp(prefix="merge-")
    marked = lambda k: rows.where(F.col("id") % 3 <= k).withColumn("worker", F.lit(f"batch {k}"))
    table = merge_batches(spark, [(k, marked(k)) for k in (0, 2, 1)], path, ids_per_bucket=500)
    assert {r.worker for r in table.select("worker").distinct().collect()} == {"batch 2"}
    assert table.count() == rows.count()


def test_merge_deals_a_large_range_to_tasks_of_bounded_size(spark, sf001, monkeypatch):
    rows = read_relation(spark, sf001, "http_requests")
    path = tempfile.mkdtemp(prefix="merge-")
    monkeypatch.setattr(merge, "TASK_ROWS", 100, raising=False)
    table = merge_batches(spark, [(0, rows), (1, rows.where(F.col("id") % 2 == 0))], path)
    sizes = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) <= 250
    assert rows_of_spark(table) == rows_of_spark(rows.distinct())


def test_quarantine_is_emptied_when_the_source_is_corrected(spark, sf001):
    root, out = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="load-")
    rows = read_relation(spark, sf001, "hist_projects")
    broken = rows.withColumn("id", F.when(F.col("id") > 3, F.col("id")))
    for source, unusable in ((broken, rows.where("id <= 3").count()), (rows, 0)):
        source.write.mode("overwrite").parquet(f"{root}/hist_projects.parquet")
        load_relation(spark, root, "hist_projects", out).collect()
        assert spark.read.parquet(f"{out}/quarantine").count() == unusable
