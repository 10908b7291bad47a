"""Samples: the common shape of every published metric value.

A sample is ``metric, kind, labels (map), series, value (double),
snapshot_ts``.  Gauges and counters give one sample per label tuple;
a histogram series gives ``NAME_bucket`` samples (one per bound, with an
``le`` label), ``NAME_sum`` and ``NAME_count``.  Samples of different
metrics, with different label sets, union into one table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from usagepulse.functions.formatting import format_bound
from usagepulse.functions.series import label_map, label_pairs, series_key, series_of_pairs
from usagepulse.operators.histogram import bucket_columns

SAMPLE_COLUMNS = ("metric", "kind", "labels", "series", "value", "snapshot_ts")
KINDS = ("gauge", "counter", "histogram")


def _samples(df: DataFrame, metric: Column, kind: str, labels: dict[str, Column],
             value: Column, snapshot_ts: Column) -> DataFrame:
    return df.select(metric.alias("metric"), F.lit(kind).alias("kind"),
                     label_map(labels).alias("labels"),
                     series_key(metric, labels).alias("series"),
                     value.cast("double").alias("value"), snapshot_ts.alias("snapshot_ts"))


def value_samples(df: DataFrame, metric: str, kind: str, label_cols: Sequence[str],
                  value_col: str, snapshot_ts: Column) -> DataFrame:
    """Gauge or counter samples: one per row, labels from the named columns."""
    if kind not in ("gauge", "counter"):
        raise ValueError(f"value samples are gauges or counters, not {kind!r}")
    labels = {name: F.col(name) for name in label_cols}
    return _samples(df, F.lit(metric), kind, labels, F.col(value_col), snapshot_ts)


def histogram_samples(rows: DataFrame, metric: str, label_cols: Sequence[str],
                      snapshot_ts: Column) -> DataFrame:
    """Samples of histogram rows ``(labels, le, bucket_count, obs_count, obs_sum)``."""
    plain = {name: F.col(name) for name in label_cols}
    buckets = _samples(rows, F.lit(f"{metric}_bucket"), "histogram",
                       {**plain, "le": format_bound(F.col("le"))},
                       F.col("bucket_count"), snapshot_ts)
    totals = rows.where(F.col("le") == F.lit(float("inf")))
    sums = _samples(totals, F.lit(f"{metric}_sum"), "histogram", plain,
                    F.col("obs_sum"), snapshot_ts)
    counts = _samples(totals, F.lit(f"{metric}_count"), "histogram", plain,
                      F.col("obs_count"), snapshot_ts)
    return buckets.unionByName(sums).unionByName(counts)


def wide_histogram_samples(wide: DataFrame, metric: str, label_cols: Sequence[str],
                           bounds: Sequence[float], snapshot_ts: Column) -> DataFrame:
    """The samples of ``histogram_samples``, made from wide histograms in one pass.

    The labels' part of the series keys is worked out once per histogram, not per sample.
    """
    def entry(part: str, le: Column, value: Column) -> Column:
        return F.struct(F.lit(f"{metric}_{part}").alias("metric"), le.alias("le"),
                        value.cast("double").alias("value"))

    plain = {name: F.col(name) for name in label_cols}
    none = F.lit(None).cast("string")
    entries = [*[entry("bucket", format_bound(F.lit(float(b))), F.col(c))
                 for b, c in zip([*bounds, float("inf")], bucket_columns(bounds))],
               entry("sum", none, F.col("obs_sum_us").cast("double") / F.lit(1_000_000.0)),
               entry("count", none, F.col("obs_count"))]
    # pairs are sorted by label name
    before, after = (F.nullif(label_pairs({n: c for n, c in plain.items() if (n < "le") == first}),
                              F.lit("")) for first in (True, False))
    rows = wide.select(*label_cols, snapshot_ts.alias("snapshot_ts"), before.alias("_before"),
                       after.alias("_after"), F.array(*entries).alias("_entries")).select(
        *label_cols, "snapshot_ts", "_before", "_after", F.inline("_entries"))
    le = F.col("le")
    pairs = F.concat_ws(",", "_before", F.concat(F.lit('le="'), le, F.lit('"')), "_after")
    return rows.select(
        "metric", F.lit("histogram").alias("kind"),
        F.when(le.isNull(), label_map(plain)).otherwise(label_map({**plain, "le": le})).alias("labels"),
        series_of_pairs(F.col("metric"), pairs).alias("series"), "value", "snapshot_ts")


def union_samples(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def family_of(metric: Column, kind: Column) -> Column:
    """Metric family: a histogram sample's name without ``_bucket/_sum/_count``."""
    return F.when(kind == F.lit("histogram"),
                  F.regexp_replace(metric, r"(_bucket|_sum|_count)$", "")).otherwise(metric)


def rows_to_samples(df: DataFrame, kind: str, name: str, snapshot_ts: Column,
                    bounds: Sequence[float] = ()) -> DataFrame:
    """Turn any result into samples: the last column is the value, the rest labels.

    The value is cast to double; rows whose value is NULL or not numeric are
    dropped.  Labels are cast to string with NULL as ``''``.  For a gauge or
    counter a label tuple seen on several rows keeps the value of its last
    row in the frame's order.  For a histogram every kept row is an
    observation.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    *label_cols, value_col = df.columns
    numeric = isinstance(df.schema[-1].dataType, (NumericType, StringType, BooleanType))
    value = F.col(f"`{value_col}`").try_cast("double") if numeric else F.lit(None).cast("double")
    labelled = df.select(
        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in label_cols],
        value.alias("_value"),
        F.monotonically_increasing_id().alias("_order")).where(F.col("_value").isNotNull())
    if kind in ("gauge", "counter"):
        last = labelled.groupBy(*label_cols).agg(F.max_by("_value", "_order").alias("_value"))
        return value_samples(last, name, kind, label_cols, "_value", snapshot_ts)
    wide = value_histogram(labelled, label_cols, F.col("_value"), bounds)
    return histogram_samples(wide, name, label_cols, snapshot_ts)


def value_histogram(df: DataFrame, group_cols: Sequence[str], value: Column,
                    bounds: Sequence[float]) -> DataFrame:
    """Histogram rows of plain double observations (no unit conversion)."""
    les = [float(b) for b in bounds] + [float("inf")]
    aggs = [F.count_if(value <= F.lit(le)).alias(f"_b{i}") for i, le in enumerate(les)]
    aggs += [F.count("*").alias("obs_count"), F.sum(value).alias("obs_sum")]
    wide = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    entries = [F.struct(F.lit(le).alias("le"), F.col(f"_b{i}").alias("bucket_count"))
               for i, le in enumerate(les)]
    return wide.select(*group_cols, F.inline(F.array(*entries)), "obs_count",
                       F.coalesce(F.col("obs_sum"), F.lit(0.0)).alias("obs_sum"))
