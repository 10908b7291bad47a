"""Keyed pseudonyms for people, sessions and addresses.

A pseudonym is the HMAC-SHA256 of a value under a secret, so it lasts as long as
the secret and nobody can compute or look it up without it.  The key comes into the
plan as the result of a one-row subquery.  Plan texts, event logs and written tables
therefore never show it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagepulse.operators.requests import left_join_non_null

BLOCK = 64  # bytes of a SHA-256 block


def key_blocks(spark: SparkSession, secret: str) -> Column:
    """The secret's inner and outer HMAC blocks as a scalar subquery."""
    if not secret:
        raise ValueError("pseudonyms need a secret text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = secret.encode()
        key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
        for batch in batches:
            yield pa.record_batch([pa.array([bytes(b ^ pad for b in key)] * len(batch), pa.binary())
                                   for pad in (0x36, 0x5C)], ["inner", "outer"])

    one = spark.range(1, numPartitions=1).mapInArrow(blocks, "inner binary, outer binary")
    return one.select(F.struct("inner", "outer")).scalar()


def pseudonym(key: Column, kind: str, value: Column) -> Column:
    """Pseudonym of a text; NULL stays NULL, and equal texts of two kinds differ."""
    message = F.concat(F.lit(f"{kind}:"), value).cast("binary")
    inner = F.unhex(F.sha2(F.concat(key["inner"], message), 256))
    return F.sha2(F.concat(key["outer"], inner), 256)


def private_requests(requests: DataFrame, users: DataFrame, secret: str) -> DataFrame:
    """Every request once, with pseudonyms for its user, session and address.

    Accounts of one person on several sites share a pseudonym.  Columns that can hold
    names or session ids in free text are left out.
    """
    distinct = requests.select("id", "action", "created_at", "completed_at", "worker", "currentsheet",
                               "user_id", "vizql_session", "user_ip").dropDuplicates(["id"])
    accounts = users.select(F.col("id").alias("account"), "system_user_id")
    known = left_join_non_null(distinct, accounts, "user_id", "account")
    person = F.coalesce(F.concat(F.lit("person "), F.col("system_user_id").cast("string")),
                        F.concat(F.lit("account "), F.col("user_id").cast("string")))
    key = key_blocks(requests.sparkSession, secret)
    return known.select(
        F.col("id").alias("request_id"), "action", "created_at", "completed_at", "worker",
        "currentsheet", pseudonym(key, "person", person).alias("person"),
        pseudonym(key, "session", F.col("vizql_session")).alias("session"),
        pseudonym(key, "address", F.col("user_ip")).alias("address"))
