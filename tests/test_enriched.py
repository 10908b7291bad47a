"""The enriched request dataset: one shuffle of the requests, whatever the sessions' sizes."""

from __future__ import annotations

from collections import Counter

from tests.extracts import make_extract
from usagepulse.operators import requests as R
from usagepulse.sources.repository import read_relation


def _enriched(spark, root: str):
    return R.enriched_requests(*[read_relation(spark, root, name) for name in (
        "http_requests", "server_users", "content_views", "content_workbooks")])


def test_split_sessions_keep_every_request_and_user(spark, monkeypatch):
    monkeypatch.setattr(R, "SESSION_ROWS", 10, raising=False)
    # made-up requests: a long session of two users, a short one, and some without a session
    rows = [{"id": k, "action": "show", "vizql_session": "long" if k < 60 else "b" if k < 65 else None,
             "user_id": k % 2 + 1} for k in range(70)]
    moved = {**rows[0], "vizql_session": "b"}  # a copy that names another session
    root = make_extract(spark, {
        "http_requests": rows + rows[::7] + [moved],
        "server_users": [{"id": k, "name": "n", "site_id": 1, "system_user_id": k} for k in (1, 2)]})
    got = Counter(r._http_requests_id for r in _enriched(spark, root).collect())
    assert got == {k: 2 if k < 65 else 1 for k in range(70)}


def test_requests_are_shuffled_once_before_the_catalog(spark, sf001):
    plan = _enriched(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert len(shuffles) == 1 and "vizql_session" in shuffles[0] and "_part" in shuffles[0]
