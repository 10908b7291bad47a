"""Hit counters: events overall, per label tuple and per day.

Events delivered twice share an id and count once.  The log is deduplicated
on the few columns a counter needs, reduced to one row per content-id
combination (and day), and only then labelled, so the name join and the
final regrouping by names handle a few thousand rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagepulse.operators.labels import attach_names


def count_distinct_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: the number of distinct non-NULL ids (0 for an empty input)."""
    return df.agg(F.count_distinct(key).alias("value"))


def hits_by_labels(events: DataFrame, dims: dict[str, tuple[str, DataFrame]],
                   extra_keys: dict[str, Column] | None = None) -> DataFrame:
    """Distinct event ids per label tuple (and optional extra keys)."""
    extra_keys = extra_keys or {}
    id_cols = [id_col for id_col, _ in dims.values()]
    distinct = (events.select("id", *id_cols, *[c.alias(n) for n, c in extra_keys.items()])
                .dropDuplicates(["id"]))
    per_ids = distinct.groupBy(*extra_keys, *id_cols).agg(F.count("*").alias("value"))
    return label_counts(per_ids, dims, list(extra_keys))


def label_counts(per_ids: DataFrame, dims: dict[str, tuple[str, DataFrame]],
                 extra_keys: Sequence[str] = ()) -> DataFrame:
    """Counts (``value``) per content ids, added up per label tuple (and extra keys)."""
    named = attach_names(per_ids, dims)
    return (named.groupBy(*extra_keys, *dims).agg(F.sum("value").cast("long").alias("value"))
            .select(*extra_keys, *dims, "value"))


def session_requests(requests: DataFrame) -> DataFrame:
    """One row: distinct request ids that carry a session id."""
    return count_distinct_ids(requests.where(F.col("vizql_session").isNotNull()))


def distinct_sessions(requests: DataFrame) -> DataFrame:
    """One row: distinct non-NULL session ids."""
    return requests.agg(F.count_distinct("vizql_session").alias("value"))
