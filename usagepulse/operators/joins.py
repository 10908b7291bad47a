"""Joins whose keys may be hot or NULL on the large side.

Neither streams nor left joins on NULL keys can count on the adaptive planner to
split a large partition, so the large side is dealt to ``SALTS`` parts and the
small side is repeated once per part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = 16


def with_salts(large: DataFrame, small: DataFrame, *spread: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_salt`` column to join on besides the key.

    ``spread`` names columns of ``large`` that differ between rows of one key.
    """
    parts = F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))
    return (large.withColumn(SALT, F.pmod(F.xxhash64(*spread), F.lit(SALTS))),
            small.withColumn(SALT, F.explode(parts)))
