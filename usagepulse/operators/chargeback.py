"""Shares of the server's working time per month, site and project.

Requests are added up per month, user and sheet before users and content are
looked up, so the joins see a small part of the log and no hot user or sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagepulse.functions.durations import micros_between, to_seconds


def monthly_usage(requests: DataFrame, users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests, busy seconds and share of the month's busy time per site and project.

    A request belongs to the site of its user's account.  Its project is that of the
    catalog view with its sheet's URL: on that site if there is one, else the view
    with the least id.  Requests without a matching view or project have project ''.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    busy = F.coalesce(micros_between(F.col("created_at"), F.col("completed_at")), F.lit(0))
    distinct = requests.select("id", "created_at", "completed_at", "user_id", "currentsheet"
                               ).dropDuplicates(["id"])
    totals = [F.sum("requests").alias("requests"), F.sum("busy").alias("busy")]
    per_user = distinct.groupBy(month.alias("month"), "user_id", "currentsheet").agg(
        F.count("*").alias("requests"), F.sum(busy).alias("busy"))
    sites = users.select(F.col("id").alias("user_id"), "site_id")
    per_sheet = per_user.join(sites, "user_id", "left").groupBy(
        "month", "site_id", "currentsheet").agg(*totals)

    least = F.min(F.struct("view_id", "project_name"))
    url = F.col("view_url").alias("currentsheet")
    here = catalog.groupBy(url, F.col("view_site_id").alias("site_id")).agg(least.alias("here"))
    anywhere = catalog.groupBy(url).agg(least.alias("anywhere"))
    view = F.coalesce("here", "anywhere")
    usage = (per_sheet.join(here, ["currentsheet", "site_id"], "left")
             .join(anywhere, "currentsheet", "left")
             .groupBy("month", "site_id", F.coalesce(view["project_name"], F.lit("")).alias("project"))
             .agg(*totals))
    whole = F.nullif(F.sum("busy").over(Window.partitionBy("month")), F.lit(0))
    return usage.select("month", "site_id", "project", F.col("requests").alias("request_count"),
                        to_seconds(F.col("busy")).alias("busy_seconds"),
                        (F.col("busy") / whole).alias("time_share"))
