"""Number formatting for the metrics text format."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_sample_value(value: Column) -> Column:
    """A double as text that parses back to the same double.

    Infinities print as ``+Inf`` / ``-Inf`` and NaN as ``NaN``, as scrapers
    expect; other values use Java's shortest round-trip form.
    """
    return (F.when(F.isnan(value), F.lit("NaN"))
            .when(value == F.lit(float("inf")), F.lit("+Inf"))
            .when(value == F.lit(float("-inf")), F.lit("-Inf"))
            .otherwise(value.cast("string")))


def format_bound(value: Column) -> Column:
    """A histogram bound as its shortest decimal: ``0.5``, ``1``, ``60``, ``+Inf``."""
    whole = (value == F.floor(value)) & (F.abs(value) < F.lit(1e15))
    return (F.when(value == F.lit(float("inf")), F.lit("+Inf"))
            .when(value == F.lit(float("-inf")), F.lit("-Inf"))
            .when(whole, value.cast("long").cast("string"))
            .otherwise(value.cast("string")))
