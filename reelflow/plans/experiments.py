"""A/B experiment jobs over the router's trial log and arm settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.rows import attach_row
from reelflow.operators import experiments as ops
from reelflow.operators import logs
from reelflow.plans.log_sql import EVENTS_CTE
from reelflow.session import job_dir
from reelflow.sources import sinks
from reelflow.sources.tables import read_table

_TRIALS = """trials AS (SELECT DISTINCT ON (trial_id) * FROM ab_trials)"""

VARIANT_COUNTS_SQL = "WITH " + _TRIALS + """
SELECT a.variant, a.backend, count(t.trial_id) AS answered
FROM arms a LEFT JOIN trials t ON t.backend = a.backend AND t.http_status = 200
  AND t.sent_at >= TIMESTAMPTZ '2025-02-15 00:00:00+00'
GROUP BY a.variant, a.backend"""

VARIANT_SUMMARY_SQL = "WITH " + _TRIALS + """
SELECT backend, count(*) AS trials, avg(duration_s) AS mean_s, stddev_samp(duration_s) AS std_s
FROM trials WHERE backend IS NOT NULL GROUP BY backend"""

TRAFFIC_CHI_SQUARE_STATISTIC_SQL = "WITH " + _TRIALS + """,
w AS (SELECT backend, weight / sum(weight) OVER () AS share FROM arms WHERE weight > 0),
o AS (SELECT w.backend, w.share, count(t.trial_id) AS obs FROM w LEFT JOIN trials t USING (backend)
      GROUP BY w.backend, w.share),
n AS (SELECT sum(obs) AS n FROM o)
SELECT CAST(n.n AS BIGINT) AS n, sum((obs - n.n * share) ^ 2 / (n.n * share)) AS chi2,
       CAST(count(*) - 1 AS INTEGER) AS df
FROM o, n GROUP BY n.n"""

TWO_SAMPLE_T_STATISTIC_SQL = "WITH " + _TRIALS + """,
s AS (
  SELECT count(*) FILTER (WHERE backend = (SELECT backend FROM arms WHERE variant = 'A')) AS n_a,
         avg(duration_s) FILTER (WHERE backend = (SELECT backend FROM arms WHERE variant = 'A')) AS m_a,
         var_samp(duration_s) FILTER (WHERE backend = (SELECT backend FROM arms WHERE variant = 'A')) AS v_a,
         count(*) FILTER (WHERE backend = (SELECT backend FROM arms WHERE variant = 'B')) AS n_b,
         avg(duration_s) FILTER (WHERE backend = (SELECT backend FROM arms WHERE variant = 'B')) AS m_b,
         var_samp(duration_s) FILTER (WHERE backend = (SELECT backend FROM arms WHERE variant = 'B')) AS v_b
  FROM trials)
SELECT n_a, n_b,
       (m_a - m_b) / sqrt(((n_a - 1) * v_a + (n_b - 1) * v_b) / (n_a + n_b - 2) * (1.0 / n_a + 1.0 / n_b))
         AS t_stat,
       CAST(n_a + n_b - 2 AS INTEGER) AS df
FROM s"""

VARIANT_BOX_STATS_SQL = "WITH " + _TRIALS + """,
q AS (SELECT backend, quantile_cont(duration_s, 0.25) AS q1, quantile_cont(duration_s, 0.5) AS median,
             quantile_cont(duration_s, 0.75) AS q3 FROM trials WHERE backend IS NOT NULL GROUP BY backend),
w AS (SELECT q.backend, q1, median, q3,
             min(duration_s) FILTER (WHERE duration_s >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(duration_s) FILTER (WHERE duration_s <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q JOIN trials t USING (backend) GROUP BY ALL)
SELECT w.backend, q1, median, q3, whisker_low, whisker_high,
       count(*) FILTER (WHERE duration_s < whisker_low OR duration_s > whisker_high) AS outliers
FROM w JOIN trials t USING (backend) GROUP BY ALL"""


ASSIGN_ROUND_ROBIN_SQL = "WITH " + EVENTS_CTE + """,
rot AS (SELECT variant, backend, row_number() OVER (ORDER BY variant) - 1 AS slot,
               count(*) OVER () AS n FROM arms WHERE weight > 0)
SELECT r.kafka_partition, r.seq, rot.variant, rot.backend
FROM (SELECT kafka_partition, seq,
             row_number() OVER (ORDER BY broker_ts, kafka_partition, seq) - 1 AS i FROM requests) r
JOIN rot ON rot.slot = r.i % rot.n"""


def _trials(spark, data_dir):
    return ops.distinct_trials(read_table(spark, data_dir, "ab_trials"))


def _arms(spark, data_dir):
    return ops.arm_rows(read_table(spark, data_dir, "arms"))


def _requests(spark, data_dir, keep=()):
    return logs.parse_request_events(read_table(spark, data_dir, "movielog"), keep=keep)


def assign_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable weighted arm assignment of every logged request."""
    return ops.assign_weighted(_requests(spark, data_dir), _arms(spark, data_dir))


def assign_round_robin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm rotation over requests in arrival order."""
    return ops.assign_round_robin(_requests(spark, data_dir, keep=("broker_ts",)),
                                  _arms(spark, data_dir))


def variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered requests per arm since the last counter reset."""
    return ops.variant_counts(_trials(spark, data_dir),
                              read_table(spark, data_dir, "arms"),
                              config.AB_STATS_SINCE)


def variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and standard deviation of response time per backend."""
    return ops.variant_summary(_trials(spark, data_dir))


def traffic_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square goodness of fit of traffic to the arm weights."""
    return ops.traffic_chi_square(_trials(spark, data_dir), _arms(spark, data_dir))


def _arm_backend(arms, variant):
    return next(a.backend for a in arms if a.variant == variant)


def two_sample_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-variance t-test on response time, arm A against arm B."""
    arms = _arms(spark, data_dir)
    return ops.two_sample_t_test(_trials(spark, data_dir), _arm_backend(arms, "A"),
                                 _arm_backend(arms, "B"))


def variant_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of response time per backend."""
    return ops.variant_box_stats(_trials(spark, data_dir))


def ab_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-arm traffic, latency and box statistics with both test results;
    the report table is written and returned."""
    trials = _trials(spark, data_dir)
    arms_df = read_table(spark, data_dir, "arms")
    arms = ops.arm_rows(arms_df)
    summary = ops.variant_summary(trials)
    box = ops.variant_box_stats(trials).select("backend", F.col("median").alias("median_s"))
    chi = ops.traffic_chi_square(trials, arms).select("chi2", F.col("p_value").alias("chi2_p"))
    t = ops.two_sample_t_test(trials, _arm_backend(arms, "A"),
                              _arm_backend(arms, "B")).select(
        "t_stat", F.col("p_value").alias("t_p"))
    tests = attach_row(chi, t)
    report = (attach_row(arms_df.select("variant", "backend", "weight")
                         .join(summary, "backend", "left").join(box, "backend", "left"),
                         tests)
              .select("variant", "backend", "weight",
                      F.coalesce("trials", F.lit(0)).cast("bigint").alias("trials"),
                      "mean_s", "std_s", "median_s", "chi2", "chi2_p", "t_stat", "t_p"))
    path = job_dir(spark, "ab_test_report")
    sinks.write_table(report, path)
    return spark.read.parquet(path)
