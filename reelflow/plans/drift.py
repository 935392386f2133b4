"""Data drift and quality jobs over parsed rating events and M."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.rows import attach_row
from reelflow.functions.text import month_label
from reelflow.operators import drift, logs
from reelflow.plans.ingest import validate_log
from reelflow.plans.interactions import interaction_table
from reelflow.plans.lookups import movie_catalog
from reelflow.plans.monitoring import watch_minutes_by_movie
from reelflow.plans.ingest import PARSE_RATING_EVENTS_SQL, SCHEMA_QUALITY_SQL
from reelflow.plans.log_sql import EVENTS_CTE
from reelflow.plans.interaction_sql import INTERACTIONS_CTE
from reelflow.session import cut_lineage, job_dir
from reelflow.sources import sinks
from reelflow.sources.tables import read_table

RATING_DISTRIBUTION_SQL = "WITH " + EVENTS_CTE + """
SELECT month, rating, rows, rows / sum(rows) OVER (PARTITION BY month) AS share FROM (
  SELECT strftime(ts, '%Y-%m') AS month, rating, count(*) AS rows
  FROM ratings WHERE ts IS NOT NULL AND rating IS NOT NULL GROUP BY ALL)"""

GENRE_DISTRIBUTION_SQL = "WITH " + INTERACTIONS_CTE + """
SELECT month, genre, flags, flags / sum(flags) OVER (PARTITION BY month) AS share FROM (
  SELECT month, genre, count(*) AS flags FROM (
    SELECT strftime(ts, '%Y-%m') AS month, unnest(list_distinct(genres)) AS genre FROM m)
  GROUP BY ALL)"""

BASELINE_PROFILE_SQL = "WITH " + EVENTS_CTE + """,
r AS (SELECT *, strftime(ts, '%Y-%m') AS month FROM ratings WHERE ts IS NOT NULL),
a AS (SELECT month, count(*) AS users, avg(n) AS activity_mean, stddev_samp(n) AS activity_std
      FROM (SELECT month, user_id, count(*) AS n FROM r WHERE user_id IS NOT NULL GROUP BY ALL)
      GROUP BY month)
SELECT v.month, v.rows, coalesce(a.users, 0) AS users, v.movies, a.activity_mean, a.activity_std
FROM (SELECT month, count(*) AS rows, count(DISTINCT movie_id) AS movies FROM r GROUP BY month) v
LEFT JOIN a USING (month)"""

JS_DIVERGENCE_SQL = "WITH " + EVENTS_CTE + """,
d AS (SELECT month, rating, rows / sum(rows) OVER (PARTITION BY month) AS share FROM (
        SELECT strftime(ts, '%Y-%m') AS month, rating, count(*) AS rows
        FROM ratings WHERE ts IS NOT NULL AND rating IS NOT NULL GROUP BY ALL)),
b AS (SELECT min(month) AS base FROM d),
later AS (SELECT DISTINCT month FROM d, b WHERE month > base),
vals AS (SELECT later.month, x.rating FROM later, (SELECT DISTINCT rating FROM d, b
           WHERE d.month = b.base OR TRUE) x),
pq AS (SELECT v.month, coalesce(p.share, 0) AS p, coalesce(q.share, 0) AS q
       FROM vals v, b
       LEFT JOIN d p ON p.month = b.base AND p.rating = v.rating
       LEFT JOIN d q ON q.month = v.month AND q.rating = v.rating)
SELECT month, (SELECT base FROM b) AS baseline_month,
       0.5 * sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
     + 0.5 * sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) AS js
FROM pq GROUP BY month"""

# Per-period rating shares and activity, and the comparison of each period
# with a baseline period; {period} is an expression over a ratings row.
_PERIOD_CTE = """,
r AS (SELECT *, {period} AS period FROM ratings WHERE ts IS NOT NULL),
d AS (SELECT period, rating, rows / sum(rows) OVER (PARTITION BY period) AS share FROM (
        SELECT period, rating, count(*) AS rows FROM r WHERE rating IS NOT NULL GROUP BY ALL)),
prof AS (
  SELECT v.period, v.rows, a.activity_mean FROM
    (SELECT period, count(*) AS rows FROM r GROUP BY period) v LEFT JOIN
    (SELECT period, avg(n) AS activity_mean FROM (
       SELECT period, user_id, count(*) AS n FROM r WHERE user_id IS NOT NULL GROUP BY ALL)
     GROUP BY period) a USING (period)),
vals AS (SELECT DISTINCT rating FROM d),
cmp AS (
  SELECT c.period, c.rows, b.rows AS b_rows,
    (SELECT 0.5 * sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
          + 0.5 * sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END)
     FROM (SELECT coalesce(dp.share, 0) AS p, coalesce(dq.share, 0) AS q FROM vals v
           LEFT JOIN d dp ON dp.period = b.period AND dp.rating = v.rating
           LEFT JOIN d dq ON dq.period = c.period AND dq.rating = v.rating)) AS rating_js,
    abs(c.activity_mean - b.activity_mean) / b.activity_mean AS activity_change,
    c.rows / b.rows AS size_ratio
  FROM prof c, prof b WHERE b.period = {base} AND c.period IN ({compared}))"""

DETECT_DRIFT_SQL = "WITH " + EVENTS_CTE + _PERIOD_CTE.format(
    period="CASE WHEN ts < TIMESTAMP '2025-02-01 00:00:00' THEN 'baseline' ELSE 'current' END",
    base="'baseline'", compared="'current'") + """
SELECT coalesce((SELECT rows FROM prof WHERE period = 'baseline'), 0) AS baseline_rows,
       coalesce((SELECT rows FROM prof WHERE period = 'current'), 0) AS current_rows,
       cmp.rating_js, CAST(NULL AS DOUBLE) AS genre_js, cmp.activity_change, cmp.size_ratio,
       coalesce(cmp.rating_js > 0.3 OR cmp.activity_change > 0.3, false) AS drift_detected,
       coalesce(cmp.size_ratio < 0.1 OR cmp.size_ratio > 10, false) AS size_warning
FROM (SELECT 1) one LEFT JOIN cmp ON true"""

MONTHLY_DRIFT_REPORTS_SQL = "WITH " + EVENTS_CTE + _PERIOD_CTE.format(
    period="strftime(ts, '%Y-%m')", base="(SELECT min(period) FROM prof)",
    compared="SELECT period FROM prof WHERE rows >= 100 AND period > "
             "(SELECT min(period) FROM prof)") + """
SELECT (SELECT min(period) FROM prof) AS baseline_month, period AS month, rows, rating_js,
       CAST(NULL AS DOUBLE) AS genre_js, activity_change, size_ratio,
       coalesce(rating_js > 0.3 OR activity_change > 0.3, false) AS drift_detected,
       coalesce(size_ratio < 0.1 OR size_ratio > 10, false) AS size_warning
FROM cmp"""

QUALITY_REPORT_SQL = MONTHLY_DRIFT_REPORTS_SQL.replace(
    "WITH ", "WITH monthly AS (WITH ", 1) + """)
SELECT total_records, valid_records, schema_violations,
       coalesce(schema_violations / nullif(total_records, 0), 0.0) AS violation_rate,
       0.3 AS drift_threshold, baseline_month IS NOT NULL AS baseline_established,
       baseline_month,
       (SELECT count(*) FROM monthly) AS months_compared,
       (SELECT count(*) FILTER (WHERE drift_detected) FROM monthly) AS months_drifted
FROM (""" + SCHEMA_QUALITY_SQL + """) q,
     (SELECT min(strftime(ts, '%Y-%m')) AS baseline_month FROM (""" + \
    PARSE_RATING_EVENTS_SQL + """) WHERE ts IS NOT NULL) b"""


def rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rating events with a time, before any cutoff or join."""
    return (logs.parse_rating_events(read_table(spark, data_dir, "movielog"))
            .where(F.col("ts").isNotNull()))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rating events per rating value and month."""
    d = drift.rating_distribution(rating_events(spark, data_dir), month_label(F.col("ts")))
    return d.select(F.col("period").alias("month"), "rating", "rows", "share")


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of the month's genre flags over M."""
    d = drift.genre_distribution(interaction_table(spark, data_dir),
                                 month_label(F.col("ts")))
    return d.select(F.col("period").alias("month"), "genre", "flags", "share")


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, users, movies and per-user activity of ratings."""
    p = drift.activity_profile(rating_events(spark, data_dir), month_label(F.col("ts")))
    return p.withColumnRenamed("period", "month")


def _first_month(dist: DataFrame):
    row = dist.agg(F.min("period").alias("b")).first()
    return row.b if row else None


def js_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """JS divergence of each month's rating shares from the first month's."""
    dist = cut_lineage(drift.rating_distribution(rating_events(spark, data_dir),
                                                 month_label(F.col("ts"))))
    base = _first_month(dist)
    if base is None:
        return spark.createDataFrame([], "month string, baseline_month string, js double")
    js = drift.js_against(dist.where(F.col("period") > base),
                          dist.where(F.col("period") == base), "rating")
    return js.select(F.col("period").alias("month"),
                     F.lit(base).alias("baseline_month"), "js")


def _compare(dist: DataFrame, profile: DataFrame, base: str,
             periods: DataFrame) -> DataFrame:
    """Drift metrics of each period of ``periods`` against ``base``."""
    js = drift.js_against(dist.join(periods, "period", "left_semi"),
                          dist.where(F.col("period") == base), "rating")
    b = profile.where(F.col("period") == base).select(
        F.col("rows").alias("b_rows"), F.col("activity_mean").alias("b_mean"))
    cur = profile.join(periods, "period", "left_semi")
    d = attach_row(cur.join(js, "period", "left"), b)
    change = F.abs(F.col("activity_mean") - F.col("b_mean")) / F.col("b_mean")
    ratio = F.col("rows") / F.col("b_rows")
    return d.select("period", "rows", F.col("js").alias("rating_js"),
                    F.lit(None).cast("double").alias("genre_js"),
                    change.alias("activity_change"), ratio.alias("size_ratio"),
                    *drift.drift_flags(F.col("js"), change, ratio))


def detect_drift(spark: SparkSession, data_dir: str,
                 cutoff: dt.datetime = config.RECENT_CUTOFF) -> DataFrame:
    """Whether ratings from ``cutoff`` on drifted from those before it."""
    events = rating_events(spark, data_dir)
    period = F.when(F.col("ts") < F.lit(cutoff), F.lit("baseline")).otherwise(
        F.lit("current"))
    dist = cut_lineage(drift.rating_distribution(events, period))
    profile = cut_lineage(drift.activity_profile(events, period))
    cur = spark.createDataFrame([("current",)], "period string")
    d = _compare(dist, profile, "baseline", cur)
    slots = spark.createDataFrame([("current",)], "period string")
    counts = profile.select("period", "rows")
    b_rows = counts.where("period = 'baseline'").select(F.col("rows").alias("baseline_rows"))
    c_rows = counts.where("period = 'current'").select(F.col("rows").alias("current_rows"))
    has_base = F.coalesce(F.col("baseline_rows"), F.lit(0)) > 0
    out = attach_row(attach_row(slots.join(d, "period", "left"), b_rows), c_rows)
    return out.select(
        F.coalesce("baseline_rows", F.lit(0)).cast("bigint").alias("baseline_rows"),
        F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
        F.when(has_base, F.col("rating_js")).alias("rating_js"),
        F.lit(None).cast("double").alias("genre_js"),
        F.when(has_base, F.col("activity_change")).alias("activity_change"),
        F.when(has_base, F.col("size_ratio")).alias("size_ratio"),
        F.when(has_base, F.coalesce("drift_detected", F.lit(False)))
        .otherwise(F.lit(False)).alias("drift_detected"),
        F.when(has_base, F.coalesce("size_warning", F.lit(False)))
        .otherwise(F.lit(False)).alias("size_warning"))


def monthly_drift(spark: SparkSession, data_dir: str, min_rows: int = 100) -> DataFrame:
    events = rating_events(spark, data_dir)
    month = month_label(F.col("ts"))
    dist = cut_lineage(drift.rating_distribution(events, month))
    profile = cut_lineage(drift.activity_profile(events, month))
    base = profile.agg(F.min("period").alias("b")).first().b
    empty = ("baseline_month string, month string, rows bigint, rating_js double, "
             "genre_js double, activity_change double, size_ratio double, "
             "drift_detected boolean, size_warning boolean")
    if base is None:
        return spark.createDataFrame([], empty)
    later = profile.where((F.col("period") > base) & (F.col("rows") >= min_rows)).select("period")
    d = _compare(dist, profile, base, later)
    return d.select(F.lit(base).alias("baseline_month"), F.col("period").alias("month"),
                    "rows", "rating_js", "genre_js", "activity_change", "size_ratio",
                    "drift_detected", "size_warning")


def monthly_drift_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every month of parsed ratings with the first month and write
    one JSON drift report per compared month."""
    reports = cut_lineage(monthly_drift(spark, data_dir))
    checked = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss")
    sinks.write_table(
        reports.select("month", F.struct(
            "drift_detected",
            F.struct("rating_js", "genre_js", "activity_change", "size_ratio",
                     "size_warning").alias("drift_metrics"),
            F.col("baseline_month"), checked.alias("timestamp")).alias("report"))
        .select("month", "report.*"),
        job_dir(spark, "drift_reports"), fmt="json", partition_by=["month"])
    return reports


def genre_drift(amounts: DataFrame, catalog: DataFrame, min_amount: int = 100) -> DataFrame:
    """``baseline_month, month, amount, genre_js, drift_detected`` for the months after
    the first with at least ``min_amount``. ``amounts``: movie_id, month, amount. A movie's
    amount counts for each of its configured genres."""
    totals = cut_lineage(amounts.groupBy("month").agg(F.sum("amount").alias("amount"))
                         .where("amount > 0"))
    base = totals.agg(F.min("month").alias("b")).first().b
    allowed = F.array(*[F.lit(g) for g in config.CONFIGURED_GENRES])
    genres = catalog.select("movie_id", F.explode(F.array_intersect("genres", allowed)).alias("genre"))
    flags = cut_lineage(amounts.join(genres, "movie_id").groupBy(F.col("month").alias("period"), "genre")
                        .agg(F.sum("amount").alias("share")).where("share > 0"))
    first = flags.where(F.col("period") == F.lit(base))
    js = drift.js_against(flags, first, "genre").withColumnRenamed("period", "month")
    if first.isEmpty():
        js = js.where("false")
    js_or_zero = F.coalesce("js", F.lit(0.0))
    return (totals.where((F.col("month") > F.lit(base)) & (F.col("amount") >= min_amount))
            .join(js, "month", "left")
            .select(F.lit(base).cast("string").alias("baseline_month"), "month",
                    F.col("amount").cast("bigint").alias("amount"), js_or_zero.alias("genre_js"),
                    (js_or_zero > config.DRIFT_THRESHOLD).alias("drift_detected")))


def genre_drift_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the genre mix of each month's ratings, and of its minutes watched, with the
    first month's; one report per kind and month is written."""
    catalog = cut_lineage(movie_catalog(spark, data_dir).select("movie_id", "genres"))
    rated = rating_events(spark, data_dir).groupBy("movie_id", month_label(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("amount"))
    watched = watch_minutes_by_movie(spark, data_dir).select(
        "movie_id", F.date_format("day", "yyyy-MM").alias("month"), F.col("minutes").alias("amount"))
    reports = None
    for kind, amounts in (("rating", rated), ("watch", watched)):
        found = genre_drift(cut_lineage(amounts), catalog).select(F.lit(kind).alias("kind"), "*")
        reports = found if reports is None else reports.unionByName(found)
    reports = cut_lineage(reports)
    sinks.write_table(reports, job_dir(spark, "genre_drift_reports"), fmt="json",
                      partition_by=["kind", "month"])
    return reports


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema violations with the drift threshold and baseline state."""
    quality = logs.schema_quality(validate_log(spark, data_dir))
    events = rating_events(spark, data_dir)
    base = events.agg(F.min(month_label(F.col("ts"))).alias("baseline_month"))
    reports = monthly_drift(spark, data_dir).agg(
        F.count(F.lit(1)).alias("months_compared"),
        F.count_if("drift_detected").alias("months_drifted"))
    return (attach_row(attach_row(quality, base), reports).select(
        "total_records", "valid_records", "schema_violations", "violation_rate",
        F.lit(config.DRIFT_THRESHOLD).alias("drift_threshold"),
        F.col("baseline_month").isNotNull().alias("baseline_established"),
        "baseline_month", "months_compared", "months_drifted"))
