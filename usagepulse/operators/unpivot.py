"""Turn one column per period into one row per period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def periods_to_rows(df: DataFrame, keys: Sequence[str], periods: Sequence[str],
                    columns: dict[str, str]) -> DataFrame:
    """For each period ``p`` take the columns ``columns[name].format(p=p)``.

    Returns ``keys + ['period'] + list(columns)`` with one row per input row
    and period, in the order of ``periods``.
    """
    entries: list[Column] = []
    for p in periods:
        entries.append(F.struct(F.lit(p).alias("period"),
                                *[F.col(tmpl.format(p=p)).alias(name)
                                  for name, tmpl in columns.items()]))
    return df.select(*keys, F.inline(F.array(*entries)))
