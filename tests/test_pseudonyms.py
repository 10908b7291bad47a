"""The private request log against HMAC as Python computes it."""

from __future__ import annotations

import hmac
import tempfile
from pathlib import Path

import pytest

from tests.extracts import make_extract
from usagepulse.operators.pseudonyms import private_requests
from usagepulse.plans.repository import publish_private_request_log
from usagepulse.sources.repository import read_relation

SECRET = "made up for this test"


def by_hand(secret: str, kind: str, value) -> str | None:
    return None if value is None else hmac.new(
        secret.encode(), f"{kind}:{value}".encode(), "sha256").hexdigest()


@pytest.mark.parametrize("secret", [SECRET, "é" * 50])
def test_pseudonyms(spark, secret):
    # made-up requests: users 1 and 2 are one person, 9 has no account
    rows = [dict(id=k, user_id=u, vizql_session=s, user_ip=ip) for k, (u, s, ip) in enumerate(
        [(1, "S", "10.0.0.1"), (2, "s", "S"), (3, "s ", None), (9, None, ""), (None, "", "10.0.0.1")])]
    root = make_extract(spark, {"http_requests": rows + rows[:2], "server_users": [
        dict(id=1, system_user_id=3), dict(id=2, system_user_id=3), dict(id=3, system_user_id=9)]})
    got = publish_private_request_log(spark, root, secret).orderBy("request_id").collect()
    people = ["person 3", "person 3", "person 9", "account 9", None]
    assert [tuple(r)[-3:] for r in got] == [
        (by_hand(secret, "person", p), by_hand(secret, "session", r["vizql_session"]),
         by_hand(secret, "address", r["user_ip"])) for p, r in zip(people, rows)]


def test_log_is_complete_and_free_of_the_secret(spark, odd):
    log, users = [read_relation(spark, odd, name) for name in ("http_requests", "server_users")]
    frame = private_requests(log, users, SECRET)
    plan = frame._jdf.queryExecution().toString()
    assert SECRET not in plan and SECRET.encode().hex() not in plan.lower()
    output = tempfile.mkdtemp(prefix="private-log-") + "/log"
    written = publish_private_request_log(spark, odd, SECRET, output)
    assert written.count() == log.select("id").distinct().count()
    assert not any(SECRET.encode() in f.read_bytes() for f in Path(output).iterdir())


def test_a_secret_is_needed(spark, odd):
    with pytest.raises(ValueError):
        publish_private_request_log(spark, odd, "")
