"""A full poll holds what the single metric jobs give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from usagepulse.functions.formatting import format_bound
from usagepulse.operators.labels import LABELS
from usagepulse.plans import audience, latency, sessions, snapshot, traffic


def single_jobs(spark, root: str) -> set[tuple]:
    """(metric, labels, value) of every sample, from one job per metric."""
    found = set()

    def add(metric: str, rows, labels: list[str], value: str = "value") -> None:
        for row in rows.collect():
            found.add((metric, tuple(sorted((c, row[c]) for c in labels)), round(row[value], 6)))

    add("server_users_count", audience.server_users_count(spark, root), ["period"])
    add("users_count", audience.users_count(spark, root), ["period", *LABELS])
    add("server_hits_total", traffic.server_hits_total(spark, root), [])
    add("server_sessions_total", traffic.server_sessions_total(spark, root), [])
    add("hits_total", traffic.hits_total(spark, root), list(LABELS))
    for metric, job, labels in (
            ("response_time_seconds", latency.response_time_seconds, list(LABELS)),
            ("session_duration_seconds", sessions.session_duration_seconds, [])):
        rows = job(spark, root).withColumn("le", format_bound(F.col("le"))).cache()
        add(f"{metric}_bucket", rows, ["le", *labels], "bucket_count")
        add(f"{metric}_count", rows, labels, "obs_count")
        add(f"{metric}_sum", rows, labels, "obs_sum")
    return found


@pytest.mark.parametrize("extract", ["sf001", "odd"])
def test_every_sample(spark, request, extract):
    root = request.getfixturevalue(extract)
    rows = snapshot.metrics_snapshot(spark, root).collect()
    got = {(r.metric, tuple(sorted(r.labels.items())), round(r.value, 6)) for r in rows}
    assert len(got) == len(rows)
    assert got == single_jobs(spark, root)
