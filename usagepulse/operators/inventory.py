"""What is published or licensed, and how much it is used.

Log rows are reduced per user first, so a hot user or sheet is combined before
it is shuffled or joined.  Every workbook and every account has a row, used or
not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagepulse.operators.requests import view_load_filter


def workbook_usage(workbooks: DataFrame, views: DataFrame, requests: DataFrame) -> DataFrame:
    """Loads, users and last load of every workbook, over all sites.

    A request loads a workbook when its sheet is the URL of one of its views.
    """
    loads = (requests.where(view_load_filter() & F.col("currentsheet").isNotNull())
             .select("id", "currentsheet", "user_id", "created_at").distinct()
             .groupBy("currentsheet", "user_id")
             .agg(F.count("*").alias("loads"), F.max("created_at").alias("last")))
    # a URL that two views of one workbook share leads to it once
    sheets = views.select(F.col("view_url").alias("currentsheet"), "workbook_id").distinct()
    usage = (loads.join(sheets, "currentsheet").groupBy("workbook_id", "user_id")
             .agg(F.sum("loads").alias("loads"), F.max("last").alias("last"))
             .groupBy("workbook_id")
             .agg(F.sum("loads").alias("load_count"), F.count("user_id").alias("user_count"),
                  F.max("last").alias("last_load_at")))
    none = F.lit(0).cast("long")
    return workbooks.select(F.col("id").alias("workbook_id"), "name", "project_name", "owner_id",
                            "size").join(usage, "workbook_id", "left").select(
        "workbook_id", "name", "project_name", "owner_id", "size",
        F.coalesce("load_count", none).alias("load_count"),
        F.coalesce("user_count", none).alias("user_count"), "last_load_at")


def account_activity(users: DataFrame, events: DataFrame, requests: DataFrame) -> DataFrame:
    """Events, requests and the last sign of life of every account."""
    def activity(log: DataFrame, user: str, count: str, last: str) -> DataFrame:
        rows = log.where(F.col(user).isNotNull()).select(
            "id", F.col(user).alias("user_id"), "created_at").distinct()
        return rows.groupBy("user_id").agg(F.count("*").alias(count), F.max("created_at").alias(last))

    accounts = users.select(F.col("id").alias("user_id"), "name", "licensing_role_name", "site_id",
                            "login_at")
    joined = (accounts
              .join(activity(events, "hist_actor_user_id", "events", "last_event"), "user_id", "left")
              .join(activity(requests, "user_id", "requests", "last_request"), "user_id", "left"))
    none = F.lit(0).cast("long")
    return joined.select(
        *accounts.columns, F.coalesce("events", none).alias("event_count"),
        F.coalesce("requests", none).alias("request_count"),
        F.greatest("login_at", "last_event", "last_request").alias("last_active_at"))
