"""Declared schemas of the eight repository relations.

Reading with a declared schema keeps a job independent of file footers, lets
Spark skip schema inference and makes a renamed or retyped column fail loudly.
"""

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HISTORICAL_EVENTS = _schema(
    ("id", LongType()), ("hist_actor_user_id", LongType()), ("created_at", TimestampType()),
    ("hist_project_id", LongType()), ("hist_workbook_id", LongType()),
    ("hist_view_id", LongType()))

HTTP_REQUESTS = _schema(
    ("id", LongType()), ("action", StringType()), ("http_referer", StringType()),
    ("http_user_agent", StringType()), ("http_request_uri", StringType()),
    ("created_at", TimestampType()), ("completed_at", TimestampType()),
    ("worker", StringType()), ("vizql_session", StringType()), ("user_ip", StringType()),
    ("currentsheet", StringType()), ("user_id", LongType()))

SERVER_USERS = _schema(
    ("id", LongType()), ("name", StringType()), ("login_at", TimestampType()),
    ("friendly_name", StringType()), ("licensing_role_id", LongType()),
    ("licensing_role_name", StringType()), ("domain_id", LongType()),
    ("system_user_id", LongType()), ("domain_name", StringType()),
    ("domain_short_name", StringType()), ("site_id", LongType()))

CONTENT_WORKBOOKS = _schema(
    ("id", LongType()), ("name", StringType()), ("workbook_url", StringType()),
    ("created_at", TimestampType()), ("updated_at", TimestampType()), ("owner_id", LongType()),
    ("project_id", LongType()), ("size", LongType()), ("view_count", LongType()),
    ("owner_name", StringType()), ("project_name", StringType()),
    ("system_user_id", LongType()), ("site_id", LongType()))

CONTENT_VIEWS = _schema(
    ("id", LongType()), ("name", StringType()), ("view_url", StringType()),
    ("created_at", TimestampType()), ("owner_id", LongType()), ("owner_name", StringType()),
    ("workbook_id", LongType()), ("index", IntegerType()), ("title", StringType()),
    ("caption", StringType()), ("site_id", LongType()))

NAMED_ENTITY = _schema(("id", LongType()), ("name", StringType()))

SCHEMAS = {
    "historical_events": HISTORICAL_EVENTS,
    "http_requests": HTTP_REQUESTS,
    "server_users": SERVER_USERS,
    "content_workbooks": CONTENT_WORKBOOKS,
    "content_views": CONTENT_VIEWS,
    "hist_projects": NAMED_ENTITY,
    "hist_workbooks": NAMED_ENTITY,
    "hist_views": NAMED_ENTITY,
}

# Fact tables carry a creation time that must be present for a row to be usable.
FACT_TABLES = ("historical_events", "http_requests")
