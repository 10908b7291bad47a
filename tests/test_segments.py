"""Visits: the window-based splitter against a sequential brute force."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from usagepulse.operators.segments import session_segments
from usagepulse.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def brute_force(rows: list[tuple], idle: float = 3600) -> set[tuple]:
    """Sequential visit rule: (session, start, end, count) per visit."""
    by_session: dict[str, list] = {}
    for session, rid, created, completed in {r[0:4] for r in rows}:
        if session is not None:
            by_session.setdefault(session, []).append((created, rid, completed))
    out = set()
    for session, reqs in by_session.items():
        reqs = sorted({(c, i, d) for c, i, d in reqs}, key=lambda r: (r[0], r[1]))
        visit = None
        for created, _, completed in reqs:
            if visit and visit["newest"] is not None and \
                    created >= visit["newest"] + dt.timedelta(seconds=idle):
                out.add((session, visit["start"], visit["newest"], visit["n"]))
                visit = None
            if visit is None:
                visit = {"start": created, "newest": None, "n": 0}
            visit["n"] += 1
            if completed is not None:
                visit["newest"] = completed if visit["newest"] is None else max(visit["newest"],
                                                                                 completed)
        out.add((session, visit["start"], visit["newest"], visit["n"]))
    return out


def _frame(spark, rows):
    schema = SCHEMAS["http_requests"]
    full = [dict(zip(["vizql_session", "id", "created_at", "completed_at"], r)) for r in rows]
    records = [tuple(r.get(f.name, "show" if f.name == "action" else None) for f in schema.fields)
               for r in full]
    return spark.createDataFrame(records, schema)


def _visits(df):
    return {(r.vizql_session, r.segment_start, r.segment_end, r.request_count)
            for r in df.collect()}


def test_hand_built_visits(spark):
    rows = [
        # gap of exactly one hour after the newest completion: a new visit
        ("a", 1, _at(0), _at(10)), ("a", 2, _at(3610), _at(3620)),
        # a visit whose only request never completed takes the next request
        ("a", 3, _at(7300), None), ("a", 4, _at(7400), _at(7410)),
        # a visit with no completion at all takes every later request
        ("b", 5, _at(0), None), ("b", 6, _at(90000), None), ("b", 7, _at(95000), _at(95001)),
        # an early long request keeps the visit open past later short ones
        ("c", 8, _at(0), _at(20000)), ("c", 9, _at(100), _at(101)), ("c", 10, _at(22000), _at(22001)),
        # repeated delivery and a request without a session
        ("a", 2, _at(3610), _at(3620)), (None, 11, _at(0), _at(99999)),
    ]
    got = _visits(session_segments(_frame(spark, rows)))
    assert got == brute_force(rows)
    assert ("a", _at(3610), _at(3620), 1) in got
    assert ("a", _at(7300), _at(7410), 2) in got
    assert ("b", _at(0), _at(95001), 3) in got


def test_chunk_borders_do_not_change_visits(spark):
    rows = []
    rid = 0
    for s in range(5):
        t = 0.0
        for k in range(60):
            rid += 1
            t += [5, 400, 3700, 120, 3599, 7200][(k + s) % 6]
            done = None if (k + s) % 7 == 0 else _at(t + (k % 4) * 30)
            rows.append((f"s{s}", rid, _at(t), done))
    frame = _frame(spark, rows)
    want = brute_force(rows)
    for chunk in (60, 3600, 86400 * 30):
        assert _visits(session_segments(frame, 3600, chunk)) == want


def test_visits_on_extract(spark, odd):
    req = pd.read_parquet(f"{odd}/http_requests.parquet")

    def naive(value):
        if pd.isna(value):
            return None
        value = pd.Timestamp(value)
        return (value.tz_convert(None) if value.tzinfo else value).to_pydatetime()

    rows = [(s, i, naive(c), naive(d))
            for s, i, c, d in zip(req.vizql_session, req.id, req.created_at, req.completed_at)
            if s is not None]
    df = spark.read.schema(SCHEMAS["http_requests"]).parquet(f"{odd}/http_requests.parquet")
    assert _visits(session_segments(df)) == brute_force(rows)
