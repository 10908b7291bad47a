"""Render samples in the metrics text format that scrapers read.

Each metric family gets a ``# HELP`` and a ``# TYPE`` line, then one line per
sample: the sample's name, its labels (sorted by name, ``le`` last, values
escaped) and its value.  Samples are ordered by their label values in
label-name order, and a histogram series lists its buckets by ascending
bound, then ``_sum``, then ``_count``.  Line numbers come from a distributed
global sort, so a family with millions of series is never gathered into one
task, and the text is written as ordered part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagepulse.functions.formatting import format_sample_value
from usagepulse.functions.series import series_from_map
from usagepulse.operators.ordering import with_global_position
from usagepulse.operators.samples import family_of

# Help text per metric family (without any name prefix).
HELP = {
    "server_users_count": "Distinct users with activity so far in the current period.",
    "users_count": "Distinct users so far in the current period per project, workbook and view.",
    "server_hits_total": "Recorded events on the server.",
    "server_sessions_total": "Requests that carry an interactive session id.",
    "hits_total": "Recorded events per project, workbook and view.",
    "response_time_seconds": "Time to load a view, from request start to completion.",
    "session_duration_seconds": "Duration of sessions idle for an hour, first request to last completion.",
}


def _help_text(family, prefix: str):
    expr = F.concat(F.lit("Custom metric "), family, F.lit("."))
    for name, text in HELP.items():
        expr = F.when(family == F.lit(prefix + name), F.lit(text)).otherwise(expr)
    return expr


def exposition_lines(samples: DataFrame, prefix: str = "") -> DataFrame:
    """``metric, line_no, line`` for one snapshot's samples."""
    tagged = samples.select(
        family_of(F.col("metric"), F.col("kind")).alias("family"), "metric", "kind", "labels",
        "value")
    label_values = F.transform(
        F.array_sort(F.map_entries(F.map_filter("labels", lambda k, v: k != F.lit("le")))),
        lambda e: e["value"])
    part = (F.when(F.col("metric").endswith("_sum") & (F.col("kind") == "histogram"), F.lit(1))
            .when(F.col("metric").endswith("_count") & (F.col("kind") == "histogram"), F.lit(2))
            .otherwise(F.lit(0)))
    le = F.coalesce(F.element_at("labels", F.lit("le")), F.lit("-Inf"))
    le_value = F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.cast("double"))
    lines = tagged.select(
        "family",
        label_values.alias("_k"), part.alias("_piece"), le_value.alias("_le"),
        F.concat(series_from_map(F.col("metric"), F.col("labels"), last_name="le"),
                 F.lit(" "), format_sample_value(F.col("value"))).alias("line"))
    placed = with_global_position(lines, [F.col("family"), F.col("_k"), F.col("_piece"),
                                          F.col("_le")])
    starts = placed.groupBy("family").agg(F.min("position").alias("_start"))
    body = placed.join(starts, "family").select(
        F.col("family").alias("metric"),
        (F.col("position") - F.col("_start") + 3).alias("line_no"), "line")
    families = tagged.select("family", "kind").distinct()
    headers = families.select(F.col("family").alias("metric"), F.inline(F.array(
        F.struct(F.lit(1).cast("long").alias("line_no"),
                 F.concat(F.lit("# HELP "), F.col("family"), F.lit(" "),
                          _help_text(F.col("family"), prefix)).alias("line")),
        F.struct(F.lit(2).cast("long").alias("line_no"),
                 F.concat(F.lit("# TYPE "), F.col("family"), F.lit(" "), F.col("kind"))
                 .alias("line")))))
    return headers.unionByName(body)


def write_exposition(lines: DataFrame, path: str) -> None:
    """Write the lines as text, families in name order, lines in order.

    The output is a folder of part files; read in name order they form the
    exposition document.
    """
    (lines.orderBy("metric", "line_no").select("line")
     .write.mode("overwrite").text(path))
