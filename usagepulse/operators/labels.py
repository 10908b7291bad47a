"""Content labels: project, workbook and view names of an event.

Metrics group by *names*, not ids: different ids sharing a name merge, and a
NULL id, a dangling id or a NULL name all become ``''``.  Names are compared
exactly as stored.

Joins run after the facts are reduced to one row per id combination wherever
the caller can aggregate first, so the dimension join sees a few thousand rows
instead of the event log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagepulse.operators.joins import SALT, with_salts

LABELS = ("project", "workbook", "view")

# Event columns holding the ids of the project, workbook and view touched.
EVENT_CONTENT_IDS = {"project": "hist_project_id", "workbook": "hist_workbook_id",
                     "view": "hist_view_id"}


def attach_names(df: DataFrame, dims: dict[str, tuple[str, DataFrame]],
                 keep_ids: bool = False, spread: Sequence[str] = ()) -> DataFrame:
    """Left-join ``(id, name)`` dimensions and add one label column per entry.

    ``dims`` maps an output label to ``(id column of df, dimension frame)``.
    Dimension ids are unique, so the joins never multiply rows.  The join
    algorithm is left to the planner: a dimension under the broadcast
    threshold is broadcast, a larger one is shuffled.  A caller that joins raw
    log rows names columns in ``spread``; they split hot and NULL ids.
    """
    out = df
    for label, (id_col, dim) in dims.items():
        names = dim.select(F.col("id").alias(f"_{label}_id"), F.col("name").alias(f"_{label}_name"))
        same = F.col(id_col) == F.col(f"_{label}_id")
        if spread:
            out, names = with_salts(out, names, *spread)
            names = names.withColumnRenamed(SALT, f"_{label}_salt")
            same = same & (F.col(SALT) == F.col(f"_{label}_salt"))
        out = out.join(names, same, "left")
    ids = {id_col for id_col, _ in dims.values()}
    joined = {f"_{label}_{part}" for label in dims for part in ("id", "name")}
    kept = [c for c in df.columns if keep_ids or c not in ids]
    return out.select(*[F.col(c) for c in kept if c not in joined],
                      *[F.coalesce(F.col(f"_{label}_name"), F.lit("")).alias(label)
                        for label in dims])


def hist_dims(projects: DataFrame, workbooks: DataFrame | None = None,
              views: DataFrame | None = None) -> dict[str, tuple[str, DataFrame]]:
    """The event-history dimensions keyed by label, for ``attach_names``."""
    dims = {"project": (EVENT_CONTENT_IDS["project"], projects)}
    if workbooks is not None:
        dims["workbook"] = (EVENT_CONTENT_IDS["workbook"], workbooks)
    if views is not None:
        dims["view"] = (EVENT_CONTENT_IDS["view"], views)
    return dims


def labeled_events(events: DataFrame, projects: DataFrame, workbooks: DataFrame,
                   views: DataFrame) -> DataFrame:
    """One row per distinct event id with its three content names."""
    distinct = events.select("id", "created_at", "hist_actor_user_id", *EVENT_CONTENT_IDS.values()
                             ).dropDuplicates(["id"])
    named = attach_names(distinct, hist_dims(projects, workbooks, views), spread=["id"])
    return named.select("id", "created_at", "hist_actor_user_id", *LABELS)
