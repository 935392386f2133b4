"""Monitoring jobs over the activity log and host counters, in batch form.
The streaming monitors in :mod:`reelflow.streaming` compute the same
results incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.rows import attach_row
from reelflow.functions.text import utc_date
from reelflow.operators import audience, incidents, interactions, logs, lookups, uptake
from reelflow.operators import monitoring as ops
from reelflow.plans.log_sql import EVENTS_CTE
from reelflow.session import cut_lineage, job_dir
from reelflow.sources import sinks
from reelflow.sources.tables import read_table

REQUEST_COUNTS_SQL = "WITH " + EVENTS_CTE + """
SELECT status, count(*) AS requests FROM requests GROUP BY status"""

LATENCY_HISTOGRAM_SQL = "WITH " + EVENTS_CTE + """,
b(le, bound) AS (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05),
  ('0.075', 0.075), ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('0.75', 0.75), ('1', 1.0),
  ('2.5', 2.5), ('5', 5.0), ('7.5', 7.5), ('10', 10.0), ('+Inf', 'inf'::DOUBLE))
SELECT le, (SELECT count(*) FROM requests WHERE latency_ms / 1000.0 <= bound) AS cumulative,
       (SELECT coalesce(sum(latency_ms / 1000.0), 0) FROM requests) AS total_sum,
       (SELECT count(*) FROM requests) AS total_count
FROM b"""

LATEST_RECOMMENDATION_SQL = "WITH " + EVENTS_CTE + """
SELECT user_id, arg_max(ts, (ts, kafka_partition, seq)) AS ts,
       arg_max(items, (ts, kafka_partition, seq)) AS items
FROM requests WHERE status = 200 AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id"""

WATCH_HISTORY_SQL = "WITH " + EVENTS_CTE + """
SELECT user_id, list_sort(list(DISTINCT movie_id)) AS movies,
       CAST(count(DISTINCT movie_id) AS INTEGER) AS n_movies
FROM watches WHERE user_id IS NOT NULL GROUP BY user_id"""

RECOMMENDATION_UPTAKE_SQL = "WITH " + EVENTS_CTE + """,
l AS (SELECT * FROM requests WHERE status = 200 AND user_id IS NOT NULL AND ts IS NOT NULL),
e AS (SELECT user_id, ts, kafka_partition, seq, movie_id, NULL AS list FROM watches
      WHERE user_id IS NOT NULL AND ts IS NOT NULL
      UNION ALL SELECT user_id, ts, kafka_partition, seq, NULL, {'p': kafka_partition, 's': seq} FROM l),
o AS (SELECT movie_id, last_value(list IGNORE NULLS) OVER (
        PARTITION BY user_id ORDER BY ts, kafka_partition, seq) AS list FROM e),
w AS (SELECT DISTINCT list.p AS p, list.s AS s, movie_id FROM o WHERE movie_id IS NOT NULL AND list IS NOT NULL),
i AS (SELECT kafka_partition AS p, seq AS s, unnest(items) AS movie_id FROM l),
t AS (SELECT DISTINCT p, s FROM i SEMI JOIN w USING (p, s, movie_id))
SELECT CAST(ts AS DATE) AS day, host, count(*) AS lists, count(t.p) AS taken_up, count(t.p) / count(*) AS uptake
FROM l LEFT JOIN t ON t.p = kafka_partition AND t.s = seq GROUP BY ALL"""

# Availability per 15-second tick over the trailing five minutes.
AVAILABILITY_TICKS_CTE = EVENTS_CTE + """,
r AS (SELECT epoch_us(ts) AS us, status FROM requests WHERE ts IS NOT NULL AND status IS NOT NULL),
t AS (SELECT DISTINCT k FROM (
        SELECT unnest(range(CAST(floor(us / 15000000) AS BIGINT) + 1,
                            CAST(floor(us / 15000000) AS BIGINT) + 21)) AS k FROM r)),
ticks AS (
  SELECT make_timestamp(k * 15000000) AS tick, count(*) AS requests,
         count(*) FILTER (WHERE status = 200) AS ok,
         count(*) FILTER (WHERE status = 200) / count(*) AS availability,
         count(*) FILTER (WHERE status = 200) / count(*) < 0.95 AS breach
  FROM t JOIN r ON r.us >= k * 15000000 - 300000000 AND r.us < k * 15000000
  GROUP BY k
)"""

AVAILABILITY_SQL = "WITH " + AVAILABILITY_TICKS_CTE + "\nSELECT * FROM ticks"

# CPU use per instance and tick from the idle counter's last two samples.
COUNTER_TICKS_CTE = """
s AS (SELECT DISTINCT instance, cpu, mode, ts, value FROM cpu_samples WHERE mode = 'idle'),
p AS (SELECT instance, cpu, epoch_us(ts) AS us, value,
        lag(epoch_us(ts)) OVER w AS us1, lag(value) OVER w AS v1,
        lead(epoch_us(ts)) OVER w AS us3
      FROM s WINDOW w AS (PARTITION BY instance, cpu ORDER BY ts)),
k AS (SELECT instance, cpu,
        CASE WHEN value < v1 THEN value / ((us - us1) / 1e6)
             ELSE (value - v1) / ((us - us1) / 1e6) END AS rate,
        unnest(range(CAST(ceil(us / 15000000) AS BIGINT),
                     CAST(floor((least(coalesce(us3, us1 + 300000000), us1 + 300000000) - 1)
                                / 15000000) AS BIGINT) + 1)) AS k
      FROM p WHERE us1 IS NOT NULL),
ticks AS (
  SELECT instance, make_timestamp(k * 15000000) AS tick, 100 - 100 * avg(rate) AS usage,
         100 - 100 * avg(rate) > 80 AS breach
  FROM k GROUP BY instance, k
)"""

COUNTER_UTILIZATION_SQL = "WITH " + COUNTER_TICKS_CTE + "\nSELECT * FROM ticks"

# Runs of breach ticks 15 s apart that last at least {hold} seconds.
_RUNS = """,
b AS (SELECT DISTINCT {keys} epoch(tick)::BIGINT AS t FROM ticks WHERE breach),
starts AS (SELECT {keys} t AS start, row_number() OVER (PARTITION BY {part} ORDER BY t) AS n
           FROM b x WHERE NOT EXISTS (SELECT 1 FROM b y WHERE {same} y.t = x.t - 15)),
stops AS (SELECT {keys} t AS stop, row_number() OVER (PARTITION BY {part} ORDER BY t) AS n
          FROM b x WHERE NOT EXISTS (SELECT 1 FROM b y WHERE {same} y.t = x.t + 15))
SELECT {keys} {label} make_timestamp(start * 1000000) AS started_at,
       make_timestamp((start + {hold}) * 1000000) AS fired_at,
       make_timestamp(stop * 1000000) AS ended_at
FROM starts JOIN stops USING ({using}) WHERE stop - start >= {hold}"""

AVAILABILITY_ALERTS_SQL = "WITH " + AVAILABILITY_TICKS_CTE + _RUNS.format(
    keys="", part="1", same="", hold=120, using="n",
    label="'LowAvailability' AS alert, 'critical' AS severity,")

CPU_ALERTS_SQL = "WITH " + COUNTER_TICKS_CTE + _RUNS.format(
    keys="instance,", part="instance", same="y.instance = x.instance AND", hold=300,
    using="instance, n", label="'HighCPUUsage' AS alert, 'warning' AS severity,")


def request_events(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return logs.parse_request_events(read_table(spark, data_dir, "movielog"), keep=keep)


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation requests by HTTP status."""
    return ops.request_counts(request_events(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative request latency histogram in seconds."""
    return ops.latency_histogram(request_events(spark, data_dir))


def latest_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most recent successfully served list."""
    return ops.latest_recommendation(request_events(spark, data_dir))


def watch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movies each user has watched."""
    return ops.watch_history(logs.parse_watch_events(read_table(spark, data_dir, "movielog")))


def _recall_inputs(spark, data_dir, keep=()):
    movielog = read_table(spark, data_dir, "movielog")
    watches = (logs.parse_watch_events(movielog) if not keep else
               _watches_with(movielog, keep))
    watches = watches.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    requests = (logs.parse_request_events(movielog, keep=keep)
                .where((F.col("status") == 200) & F.col("user_id").isNotNull()
                       & F.col("ts").isNotNull()))
    return watches, requests


def _watches_with(movielog, keep):
    w = logs.parse_watch_events(movielog)
    extra = movielog.select("kafka_partition", "seq", *keep).dropDuplicates(
        ["kafka_partition", "seq"])
    return w.join(extra, ["kafka_partition", "seq"])


ORDER = ["ts", "kafka_partition", "seq"]


def live_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every watch, the share of the user's distinct watched movies found
    in their latest served list."""
    watches, requests = _recall_inputs(spark, data_dir)
    out = ops.scoped_recall(watches, requests, ["user_id"], ORDER,
                            F.date_trunc("hour", "ts"))
    return out.select("kafka_partition", "seq", "user_id", "ts", "recall")


def retention_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live recall with monitor state forgotten every three days."""
    watches, requests = _recall_inputs(spark, data_dir)
    watches = watches.withColumn("epoch_start", ops.epoch_start(F.col("ts")))
    requests = requests.withColumn("epoch_start", ops.epoch_start(F.col("ts")))
    out = ops.scoped_recall(watches, requests, ["user_id", "epoch_start"], ORDER,
                            F.date_trunc("hour", "ts"))
    return out.select("kafka_partition", "seq", "user_id", "epoch_start", "recall")


def arrival_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streaming recall monitor: events applied in
    arrival order within three-day epochs of the line time; the recall at
    each user's last watch in arrival order."""
    watches, requests = _recall_inputs(spark, data_dir, keep=("broker_ts",))
    watches = watches.withColumn("epoch_start", ops.epoch_start(F.col("ts")))
    requests = requests.withColumn("epoch_start", ops.epoch_start(F.col("ts")))
    arrival = ["broker_ts", "kafka_partition", "seq"]
    out = ops.scoped_recall(watches, requests, ["user_id", "epoch_start"], arrival,
                            F.date_trunc("hour", "broker_ts"))
    last = F.max_by(F.struct("kafka_partition", "seq", "recall"),
                    F.struct(*[F.col(c) for c in arrival]))
    return (out.groupBy("user_id").agg(last.alias("l"))
            .select("user_id", "l.kafka_partition", "l.seq", "l.recall"))


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of successful requests over a trailing five minutes, every
    fifteen seconds."""
    return ops.availability(request_events(spark, data_dir))


def watch_minutes_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes watched and viewers per movie and UTC day. A minute that a user asks
    for again on the same day counts once."""
    watches = logs.parse_watch_events(read_table(spark, data_dir, "movielog")).where(
        "ts IS NOT NULL AND user_id IS NOT NULL AND minute_watched IS NOT NULL")
    minutes = watches.select(utc_date(F.col("ts")).alias("day"), "movie_id", "user_id",
                             "minute_watched").distinct()
    per_user = minutes.groupBy("day", "movie_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day", "movie_id").agg(
        F.sum("n").alias("minutes"), F.count(F.lit(1)).alias("viewers"))


WATCH_MINUTES_BY_MOVIE_SQL = "WITH " + EVENTS_CTE + """
SELECT CAST(ts AS DATE) AS day, movie_id, count(DISTINCT (user_id, minute_watched)) AS minutes,
       count(DISTINCT user_id) AS viewers
FROM watches WHERE ts IS NOT NULL AND user_id IS NOT NULL AND minute_watched IS NOT NULL
GROUP BY ALL"""


def served_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of catalog movies in the lists that each host served on each UTC day."""
    served = logs.parse_request_events(read_table(spark, data_dir, "movielog")).where(
        "status = 200 AND ts IS NOT NULL").select(
        utc_date(F.col("ts")).alias("day"), "host", F.explode_outer("items").alias("movie_id")).distinct()
    catalog = lookups.build_movie_catalog(read_table(spark, data_dir, "movie_fetches")).select(
        "movie_id", F.lit(1).alias("known"))
    found = served.join(catalog, "movie_id", "left").groupBy("day", "host").agg(
        F.count("known").alias("served_movies"))
    return attach_row(found, catalog.agg(F.count(F.lit(1)).alias("catalog_movies"))).select(
        "*", F.try_divide("served_movies", "catalog_movies").alias("coverage"))


def availability_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-availability alerts: breaches held for two minutes."""
    runs = ops.sustained_runs(availability(spark, data_dir), [], 120)
    return runs.select(F.lit("LowAvailability").alias("alert"),
                       F.lit("critical").alias("severity"),
                       "started_at", "fired_at", "ended_at")


def counter_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU use per instance every fifteen seconds from the idle counter."""
    return ops.counter_utilization(read_table(spark, data_dir, "cpu_samples"))


def cpu_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-CPU alerts: usage above 80 held for five minutes."""
    runs = ops.sustained_runs(counter_utilization(spark, data_dir), ["instance"], 300)
    return runs.select("instance", F.lit("HighCPUUsage").alias("alert"),
                       F.lit("warning").alias("severity"),
                       "started_at", "fired_at", "ended_at")


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of served latency per host."""
    return ops.approx_latency_quantiles(request_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily distinct users and watched movies, exact event
    counts."""
    events = interactions.parse_day_events(read_table(spark, data_dir, "movielog"))
    return ops.approx_daily_active_users(events)


def _recall_sql(scope: str, epoch: str) -> str:
    return "WITH " + EVENTS_CTE + f""",
ev AS (
  SELECT kafka_partition, seq, ts, user_id, movie_id, NULL::VARCHAR[] AS items, true AS is_watch,
         {epoch} AS epoch_start
  FROM watches WHERE user_id IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT kafka_partition, seq, ts, user_id, NULL, items, false, {epoch}
  FROM requests WHERE status = 200 AND user_id IS NOT NULL AND ts IS NOT NULL
),
s AS (
  SELECT *, list_distinct(list(movie_id) OVER w) AS watched,
         last_value(CASE WHEN NOT is_watch THEN items END IGNORE NULLS) OVER w AS latest
  FROM ev WINDOW w AS (PARTITION BY {scope} ORDER BY ts, kafka_partition, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT kafka_partition, seq, user_id, {{out}},
       CASE WHEN latest IS NULL THEN 0.0
            ELSE len(list_intersect(list_distinct(latest), watched)) / len(watched) END AS recall
FROM s WHERE is_watch"""


LIVE_RECALL_SQL = _recall_sql("user_id", "NULL").replace("{out}", "ts")
RETENTION_EPOCHS_SQL = _recall_sql(
    "user_id, epoch_start",
    "make_timestamp((epoch_us(ts) // 259200000000) * 259200000000)").replace(
    "{out}", "epoch_start")


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of served lists from which the user then watched a movie, per day and host."""
    log = read_table(spark, data_dir, "movielog")
    return uptake.recommendation_uptake(logs.parse_watch_events(log), logs.parse_request_events(log))


ALSO_WATCHED_SQL = "WITH " + EVENTS_CTE + """,
h AS (SELECT DISTINCT user_id, movie_id FROM watches WHERE user_id IS NOT NULL),
v AS (SELECT movie_id, count(*) AS n FROM h GROUP BY movie_id),
p AS (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared
      FROM h a JOIN h b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) > 1),
s AS (SELECT p.*, round(shared / sqrt(x.n::DOUBLE * y.n), 9) AS score
      FROM p JOIN v x ON x.movie_id = p.movie_id JOIN v y ON y.movie_id = other_id)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, other_id) AS rank,
       other_id, shared, score FROM s QUALIFY rank <= 20"""


def also_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie, the 20 others that share most of its audience."""
    watches = logs.parse_watch_events(read_table(spark, data_dir, "movielog"))
    return audience.also_watched(watches.where("user_id IS NOT NULL").select("user_id", "movie_id").distinct())


INCIDENT_REPORT_SQL = f"""WITH a AS ({AVAILABILITY_ALERTS_SQL}), c AS ({CPU_ALERTS_SQL}), {EVENTS_CTE},
q AS (SELECT a.started_at, user_id, host, status <> 200 AS bad FROM a JOIN requests
      ON status IS NOT NULL AND ts >= started_at - INTERVAL 5 MINUTE AND ts < ended_at),
h AS (SELECT started_at, host, row_number() OVER (PARTITION BY started_at ORDER BY count(*) DESC, host) AS place
      FROM q WHERE bad GROUP BY started_at, host)
SELECT started_at, fired_at, ended_at,
       (SELECT count(*) FROM q WHERE q.started_at = a.started_at) AS requests,
       (SELECT count(*) FROM q WHERE q.started_at = a.started_at AND bad) AS failed,
       (SELECT count(DISTINCT user_id) FROM q WHERE q.started_at = a.started_at AND bad) AS users_hit,
       (SELECT max(host) FROM h WHERE h.started_at = a.started_at AND place = 1) AS worst_host,
       (SELECT count(*) FROM c WHERE c.started_at <= a.ended_at AND c.ended_at >= a.started_at) AS cpu_alerts
FROM a"""


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every low-availability alert with the requests it saw, the users hit, the worst host
    and the CPU alerts at the same time. The table is written."""
    alerts = cut_lineage(availability_alerts(spark, data_dir).select("started_at", "fired_at", "ended_at"))
    path = job_dir(spark, "incident_report")
    sinks.write_table(incidents.incident_report(alerts, request_events(spark, data_dir),
                                                cpu_alerts(spark, data_dir)), path)
    return spark.read.parquet(path)
