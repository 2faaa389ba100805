"""Queries that build and persist tables derived from the request archive."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.jobs.export import export_requests
from logtally.jobs.url_versions import UrlVersions, filter_full_downloads
from logtally.sources.scratch import new_scratch_path
from logtally.sources.tables import request_archive

EXPORT_SECRET_SETTING = "spark.logtally.export.secret"


def shareable_request_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive with daily host pseudonyms and rare paths suppressed, and read it back.

    The secret comes from ``spark.logtally.export.secret``. If unset, a random one is generated for
    the session.
    """
    if spark.conf.get(EXPORT_SECRET_SETTING, None) is None:
        spark.conf.set(EXPORT_SECRET_SETTING, secrets.token_hex())
    path = new_scratch_path(spark, "export")
    secret = spark.conf.get(EXPORT_SECRET_SETTING)
    return export_requests(request_archive(spark, data_dir), path, secret)


def url_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL version history (SCD Type 2), loading the archive's last week incrementally."""
    requests = filter_full_downloads(request_archive(spark, data_dir))
    cutoff_date = F.date_sub(F.lit(requests.agg(F.max("date")).first()[0]), 7)
    history = UrlVersions(spark, new_scratch_path(spark, "url-versions"))
    history.update(requests.filter(F.col("date") <= cutoff_date), "earlier")
    history.update(requests.filter(F.col("date") > cutoff_date), "last-week")
    return history.read()


URL_VERSION_HISTORY_SQL = """
    WITH sizes AS (
        SELECT endpoint, date, content_size, count(*) AS n FROM request_archive
        WHERE date IS NOT NULL AND method = 'GET' AND status = 200 AND content_size > 0
        GROUP BY ALL
    ),
    days AS (
        SELECT endpoint, date, first(content_size ORDER BY n DESC, content_size DESC) AS usual,
            sum(n) AS n
        FROM sizes GROUP BY endpoint, date
    ),
    changes AS (
        SELECT *,
            usual IS DISTINCT FROM lag(usual) OVER (PARTITION BY endpoint ORDER BY date) AS new
        FROM days
    ),
    numbered AS (
        SELECT *, (count_if(new) OVER (PARTITION BY endpoint ORDER BY date))::INTEGER AS version
        FROM changes
    )
    SELECT endpoint, version, usual AS content_size, min(date) AS valid_from,
        lead(min(date)) OVER (PARTITION BY endpoint ORDER BY version) AS valid_to,
        sum(n)::BIGINT AS hits
    FROM numbered GROUP BY endpoint, version, usual
"""
