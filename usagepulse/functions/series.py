"""Series identity of a labelled sample.

A series key is the metric name followed, when there are labels, by
``{name="value",...}`` with the pairs sorted by label name.  Backslash, double
quote and newline are escaped inside values, so that two label tuples that
differ in any value never share a key (``('a/b', 'c')`` and ``('a', 'b/c')``
stay apart).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_label_value(value: Column) -> Column:
    """Escape backslash, double quote and newline in a label value."""
    escaped = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit('"'), F.lit('\\"'))
    return F.replace(escaped, F.lit("\n"), F.lit("\\n"))


def label_map(labels: dict[str, Column]) -> Column:
    """A ``map<string,string>`` of the labels; an empty map when there are none."""
    if not labels:
        return F.create_map().cast("map<string,string>")
    entries = []
    for name, value in labels.items():
        entries += [F.lit(name), value.cast("string")]
    return F.create_map(*entries)


def series_from_map(metric: Column, labels: Column, last_name: str | None = None) -> Column:
    """Series key from a metric column and a label map.

    Pairs are sorted by label name.  With ``last_name`` that label is written
    last instead (the exposition format puts ``le`` at the end).
    """
    entries = F.map_entries(labels)
    if last_name is None:
        ordered = F.array_sort(entries)
    else:
        ordered = F.array_sort(entries, lambda a, b: F.when(
            (a["key"] == F.lit(last_name)) & (b["key"] != F.lit(last_name)), F.lit(1)).when(
            (b["key"] == F.lit(last_name)) & (a["key"] != F.lit(last_name)), F.lit(-1)).when(
            a["key"] < b["key"], F.lit(-1)).when(a["key"] > b["key"], F.lit(1)).otherwise(F.lit(0)))
    pairs = F.transform(ordered, lambda e: F.concat(
        e["key"], F.lit('="'), escape_label_value(e["value"]), F.lit('"')))
    return F.when(F.size(labels) == 0, metric).otherwise(
        F.concat(metric, F.lit("{"), F.array_join(pairs, ","), F.lit("}")))


def label_pairs(labels: dict[str, Column]) -> Column:
    """``name="value"`` of every label that is not NULL, sorted by name, comma-joined."""
    return F.concat_ws(",", *[F.when(labels[name].isNotNull(), F.concat(
        F.lit(f'{name}="'), escape_label_value(labels[name].cast("string")), F.lit('"')))
        for name in sorted(labels)])


def series_of_pairs(metric: Column, pairs: Column) -> Column:
    return F.when(pairs == F.lit(""), metric).otherwise(
        F.concat(metric, F.lit("{"), pairs, F.lit("}")))


def series_key(metric: Column, labels: dict[str, Column]) -> Column:
    """Series key from a metric column and named label columns.

    The label names are known here, so they are sorted once in Python and
    the key is a flat ``concat_ws``; a NULL label is left out.
    """
    return series_of_pairs(metric, label_pairs(labels)) if labels else metric
