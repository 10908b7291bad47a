"""The enriched request dataset and the view-load observations behind it.

Requests are matched to the content catalog (views joined to their
workbooks) by ``currentsheet = view_url`` on any site, and to every known
user seen in their session.  The wide row-level dataset is available, but
the latency histograms never build it: they reduce view loads to one row per
sheet (with a per-request weight for the session-user fan-out) and join the
catalog to that, so the join input is as small as the number of sheets.

Join keys that are NULL (a quarter of requests have no session, a fifth no
sheet) never match; those rows are spread over all tasks of a join instead of
being shuffled into a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagepulse.functions.durations import micros_between, to_seconds
from usagepulse.operators.histogram import (RESPONSE_TIME_BOUNDS, histogram_wide, merge_wide)
from usagepulse.operators.joins import SALT, with_salts
from usagepulse.operators.sessions import SESSION, session_user_counts

# Parts to which rows without a join key are dealt.
NULL_PARTS = 1024
# A session of more requests than this is dealt to several parts.
SESSION_ROWS = 100_000

# Request actions that load a view.  Compared exactly: other spellings such
# as 'Show' or 'show ' are different actions.
VIEW_LOAD_ACTIONS = ("bootstrapSession", "show")

CATALOG_VIEW_COLUMNS = {
    "id": "view_id", "name": "view_name", "view_url": "view_url", "created_at": "view_created_at",
    "owner_id": "view_owner_id", "owner_name": "view_owner_name", "index": "index",
    "title": "title", "caption": "caption", "site_id": "view_site_id",
    "workbook_id": "_view_workbook_id"}
CATALOG_WORKBOOK_COLUMNS = {
    "id": "workbook_id", "name": "workbook_name", "workbook_url": "workbook_url",
    "created_at": "workbook_created_at", "updated_at": "workbook_updated_at",
    "owner_id": "workbook_owner_id", "owner_name": "workbook_owner_name",
    "project_id": "project_id", "project_name": "project_name", "size": "size",
    "view_count": "view_count", "system_user_id": "workbook_system_user_id",
    "site_id": "workbook_site_id"}
CATALOG_COLUMNS = (
    "view_id", "view_name", "view_url", "view_created_at", "view_owner_id", "view_owner_name",
    "index", "title", "caption", "view_site_id", "workbook_id", "workbook_name", "workbook_url",
    "workbook_created_at", "workbook_updated_at", "workbook_owner_id", "workbook_owner_name",
    "project_id", "project_name", "size", "view_count", "workbook_system_user_id",
    "workbook_site_id")


def content_catalog(views: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Views with their workbook; views whose workbook is missing are left out."""
    v = views.select(*[F.col(c).alias(a) for c, a in CATALOG_VIEW_COLUMNS.items()])
    w = workbooks.select(*[F.col(c).alias(a) for c, a in CATALOG_WORKBOOK_COLUMNS.items()])
    return v.join(w, v["_view_workbook_id"] == w["workbook_id"]).select(*CATALOG_COLUMNS)


def view_load_filter(action: Column | None = None) -> Column:
    return (action if action is not None else F.col("action")).isin(*VIEW_LOAD_ACTIONS)


def left_join_non_null(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       spread: str = "id") -> DataFrame:
    """Left join in which rows with a NULL key are spread over all tasks.

    The result equals ``left.join(right, left_key == right_key, 'left')``.  A plain
    join would hash all NULL keys to one shuffle partition; here they are dealt out
    by a hash of the column ``spread``.  Hot keys are split by the adaptive planner.
    """
    part = F.when(F.col(left_key).isNotNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(spread), F.lit(NULL_PARTS)) + 1)
    # always 0, but not a constant, which the planner would take out of the join's keys
    zero = F.pmod(F.xxhash64(right_key), F.lit(1))
    kept = [] if left_key == right_key else [right_key]
    other = right.withColumn("_key", F.col(right_key)).withColumn("_zero", zero).select(
        "_key", "_zero", *kept, *[c for c in right.columns if c != right_key])
    joined = left.withColumn("_part", part).join(
        other, (F.col(left_key) == F.col("_key")) & (F.col("_part") == F.col("_zero")), "left")
    return joined.drop("_key", "_part", "_zero")


def with_session_weight(loads: DataFrame, requests: DataFrame, users: DataFrame,
                        spread: str = "id") -> DataFrame:
    """Add ``weight``: how many rows the session-user fan-out gives a request.

    A request appears once per distinct known user of its session, and once
    when there is none (or no session).
    """
    counts = session_user_counts(requests, users)
    weighted = left_join_non_null(loads, counts, SESSION, SESSION, spread)
    return weighted.withColumn("weight", F.greatest(F.coalesce(F.col("session_users"), F.lit(1)),
                                                    F.lit(1)).cast("long")).drop("session_users")


def view_loads(requests: DataFrame, completed_only: bool = True) -> DataFrame:
    """Distinct view-load requests with the columns the latency metrics need."""
    loads = requests.where(view_load_filter())
    if completed_only:
        loads = loads.where(F.col("completed_at").isNotNull())
    return (loads.select("id", SESSION, "currentsheet", "created_at", "completed_at")
            .where(F.col("currentsheet").isNotNull())
            .dropDuplicates(["id"]))


def catalog_labels(catalog: DataFrame) -> DataFrame:
    """Catalog rows that can label a latency series: those with a project."""
    return catalog.where(F.col("project_name").isNotNull()).select(
        F.col("view_url"),
        F.col("project_name").alias("project"),
        F.coalesce(F.col("workbook_name"), F.lit("")).alias("workbook"),
        F.coalesce(F.col("view_name"), F.lit("")).alias("view"))


def response_time_wide(requests: DataFrame, users: DataFrame | None, catalog: DataFrame,
                       extra_keys: dict[str, Column] | None = None, fanout: bool = True,
                       completed_window: tuple[Column | None, Column | None] = (None, None),
                       bounds: Sequence[float] = RESPONSE_TIME_BOUNDS) -> DataFrame:
    """Wide latency histograms per (project, workbook, view[, extra keys]).

    Each distinct view-load request is observed once per catalog match with a
    project, times its session-user fan-out when ``fanout``.  Requests are
    first reduced to one wide row per (sheet, extra keys); only that reduced
    frame is joined to the catalog.  ``completed_window`` keeps requests with
    ``lo < completed_at <= hi``.
    """
    loads = view_loads(requests)
    lo, hi = completed_window
    if lo is not None:
        loads = loads.where(F.col("completed_at") > lo)
    if hi is not None:
        loads = loads.where(F.col("completed_at") <= hi)
    if fanout:
        loads = with_session_weight(loads, requests, users)
        weight = F.col("weight")
    else:
        weight = None
    extra_keys = extra_keys or {}
    loads = loads.select("*", *[c.alias(n) for n, c in extra_keys.items()])
    key_names = list(extra_keys)
    micros = micros_between(F.col("created_at"), F.col("completed_at"))
    per_sheet = histogram_wide(loads, ["currentsheet", *key_names], micros, bounds, weight)
    return label_sheets(per_sheet, catalog, key_names, bounds)


def label_sheets(per_sheet: DataFrame, catalog: DataFrame, key_names: Sequence[str] = (),
                 bounds: Sequence[float] = RESPONSE_TIME_BOUNDS) -> DataFrame:
    """Wide histograms per sheet, added up per label triple of the catalog."""
    labelled = per_sheet.join(catalog_labels(catalog),
                              per_sheet["currentsheet"] == F.col("view_url"))
    return merge_wide(labelled, [*key_names, "project", "workbook", "view"], bounds)


def distinct_by_session(requests: DataFrame, large: DataFrame) -> DataFrame:
    """One row per request id, dealt out by session and ``_part`` in a single shuffle.

    ``large`` gives the sessions to split (``_large``) and into how many ``_parts``;
    rows without a session are split as well.  Copies of a request share its session;
    where they do not, those of one session are kept.
    """
    session = F.xxhash64(SESSION)
    moved = (requests.groupBy("id").agg(F.min(session).alias("_kept"), F.max(session).alias("_max"))
             .where(F.col("_kept") != F.col("_max")).select(F.col("id").alias("_id"), "_kept"))
    # both are empty or small: ids on which copies disagree, and very long sessions
    rows = (requests.join(F.broadcast(moved), F.col("id").eqNullSafe(F.col("_id")), "left")
            .where(F.col("_kept").isNull() | (session == F.col("_kept")))
            .join(F.broadcast(large), F.col(SESSION) == F.col("_large"), "left"))
    parts = F.when(F.col(SESSION).isNull(), F.lit(NULL_PARTS)).otherwise(
        F.coalesce(F.col("_parts"), F.lit(1)))
    return (rows.select(*requests.columns, F.pmod(F.xxhash64("id"), parts).alias("_part"))
            .repartition(SESSION, "_part").dropDuplicates([SESSION, "_part", "id"]))


def enriched_requests(requests: DataFrame, users: DataFrame, views: DataFrame,
                      workbooks: DataFrame, fanout: bool = True) -> DataFrame:
    """The wide request dataset, one row per request, session user and catalog match.

    With ``fanout`` the user columns come from every known user of the
    request's session; without it from the request's own user.
    """
    catalog = content_catalog(views, workbooks)
    bounds = (requests.where(F.col(SESSION).isNotNull()).groupBy(F.col(SESSION).alias("_b_session"))
              .agg(F.max("completed_at").alias("_http_requests_max_completed_at"),
                   F.min("created_at").alias("_http_requests_min_created_at"),
                   (F.floor(F.count("*") / SESSION_ROWS) + 1).alias("_parts")))
    reqs = distinct_by_session(requests, bounds.where("_parts > 1").select(
        F.col("_b_session").alias("_large"), "_parts"))
    user_cols = users.select(
        F.col("id").alias("_users_id"), F.col("name").alias("_users_name"),
        F.col("login_at").alias("_users_login_at"),
        F.col("friendly_name").alias("_users_friendly_name"),
        F.col("system_user_id").alias("_users_system_user_id"),
        F.col("domain_name").alias("_users_domain_name"),
        F.col("domain_short_name").alias("_users_domain_short_name"))
    per_session = bounds
    if fanout:
        # Per session: its bounds and one row per known user, joined on the
        # small per-session side first so the wide request rows are shuffled
        # by session only once.
        pairs = (requests.where(F.col(SESSION).isNotNull() & F.col("user_id").isNotNull())
                 .select(F.col(SESSION).alias("_su_session"), F.col("user_id").alias("_su_user"))
                 .distinct())
        session_people = pairs.join(user_cols, pairs["_su_user"] == user_cols["_users_id"]
                                    ).drop("_su_user")
        per_session = bounds.join(session_people,
                                  bounds["_b_session"] == session_people["_su_session"], "left"
                                  ).drop("_su_session")
    per_part = per_session.withColumn(
        "_b_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    with_bounds = reqs.join(per_part, (F.col(SESSION) == F.col("_b_session"))
                            & (F.col("_part") == F.col("_b_part")), "left"
                            ).drop("_b_session", "_b_part", "_part")
    if not fanout:
        with_bounds = left_join_non_null(with_bounds, user_cols, "user_id", "_users_id")
    cat = catalog.select(
        F.col("view_url").alias("_views_view_url"), F.col("view_id").alias("_views_id"),
        F.col("view_name").alias("_views_name"), F.col("view_created_at").alias("_views_created_at"),
        F.col("title").alias("_views_title"), F.col("workbook_id").alias("_workbooks_id"),
        F.col("workbook_name").alias("_workbooks_name"),
        F.col("workbook_url").alias("_workbooks_workbook_url"),
        F.col("workbook_created_at").alias("_workbooks_created_at"),
        F.col("workbook_updated_at").alias("_workbooks_updated_at"),
        F.col("workbook_owner_id").alias("_workbooks_owner_id"),
        F.col("size").alias("_workbooks_size"),
        F.col("workbook_owner_name").alias("_workbooks_owner_name"),
        F.col("project_name").alias("_workbooks_project_name"))
    full = left_join_non_null(with_bounds, cat, "currentsheet", "_views_view_url")
    return full.select(
        F.col("id").alias("_http_requests_id"), F.col("action").alias("_http_requests_action"),
        F.col("http_referer").alias("_http_requests_http_referer"),
        F.col("http_user_agent").alias("_http_requests_http_user_agent"),
        F.col("http_request_uri").alias("_http_requests_http_request_uri"),
        F.col("created_at").alias("_http_requests_created_at"),
        F.col("completed_at").alias("_http_requests_completed_at"),
        F.col("worker").alias("_http_requests_worker"),
        F.col(SESSION).alias("_http_requests_vizql_session"),
        F.col("user_ip").alias("_http_requests_user_ip"), "currentsheet",
        "_users_id", "_users_name", "_users_login_at", "_users_friendly_name",
        "_users_system_user_id", "_users_domain_name", "_users_domain_short_name",
        "_views_id", "_views_name", "_views_view_url", "_views_created_at", "_views_title",
        "_workbooks_id", "_workbooks_name", "_workbooks_workbook_url", "_workbooks_created_at",
        "_workbooks_updated_at", "_workbooks_owner_id", "_workbooks_size",
        "_workbooks_owner_name", "_workbooks_project_name",
        "_http_requests_max_completed_at", "_http_requests_min_created_at")


def view_load_observations(requests: DataFrame, users: DataFrame | None, catalog: DataFrame,
                           fanout: bool = True, with_incomplete: bool = True) -> DataFrame:
    """Row-level view-load observations with their user and view ids.

    One row per distinct view-load request, matching catalog view with a
    project and (with ``fanout``) known session user.  ``duration_seconds``
    is NULL for a request that never completed.
    """
    loads = view_loads(requests, completed_only=not with_incomplete)
    labels = catalog.where(F.col("project_name").isNotNull()).select(
        F.col("view_url"), F.col("view_id"), F.col("project_name").alias("project"),
        F.col("workbook_name").alias("workbook"), F.col("view_name").alias("view"))
    loads, labels = with_salts(loads, labels.withColumnRenamed("view_url", "currentsheet"), "id")
    matched = loads.join(labels, ["currentsheet", SALT])
    if fanout:
        pairs = (requests.where(F.col(SESSION).isNotNull() & F.col("user_id").isNotNull())
                 .select(F.col(SESSION).alias("_su_session"), "user_id").distinct())
        known = pairs.join(users.select(F.col("id").alias("user_id")), "user_id")
        matched = left_join_non_null(matched, known, SESSION, "_su_session")
    else:
        matched = matched.withColumn("user_id", F.lit(None).cast("long"))
    return matched.select(
        F.col("id").alias("request_id"), "user_id", "view_id", "project", "workbook", "view",
        "created_at",
        to_seconds(micros_between(F.col("created_at"), F.col("completed_at"))).alias("duration_seconds"))
