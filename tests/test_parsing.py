"""Line parsing and validation on hand-written lines (made up for the test)."""

import datetime as dt

from reelflow.operators import logs

LINES = [
    (0, 1, "2025-02-03T14:27:51,254871,GET /data/m/fargo+1996/12.mpg"),
    (0, 2, "  2025-02-04T22:59,007,GET /rate/fargo+1996=5 \r\n"),
    (0, 3, "\t2025-02-04T22:59:10,abc,GET /rate/12=4"),
    (0, 4, ""),
    (0, 5, "2025-02-04T22:59:10,12"),
    (0, 6, "2025-02-30T10:00:00,-5,GET /data/m/x/1Xmpg"),
    (0, 7, "2025-02-05T10:00:00,9,recommendation request host-a:8082, status 200, "
           "result: a, b,c , , 74 ms"),
    (0, 8, "2025-02-05T10:00:00,9,recommendation request host-b, status 500, "
           "result: Internal Server Error, NaN ms"),
    (0, 1, "2025-02-03T14:27:51,254871,GET /data/m/fargo+1996/12.mpg"),
    (1, 9, None),
]


def _log(spark):
    return spark.createDataFrame(LINES, "kafka_partition int, seq bigint, value string")


def test_validation_reasons(spark):
    got = {(r.seq): (r.is_valid, r.reason) for r in logs.validate_log(_log(spark)).collect()}
    assert got[1] == (True, None)
    assert got[2] == (False, "no_pattern")
    assert got[3] == (True, None)
    assert got[4] == (False, "empty")
    assert got[5] == (False, "missing_parts")
    assert got[9] == (False, "empty")
    assert len(got) == 9


def test_watch_parsing(spark):
    rows = {r.seq: r for r in logs.parse_watch_events(_log(spark)).collect()}
    assert set(rows) == {1, 6}
    assert rows[1].movie_id == "fargo+1996" and rows[1].minute_watched == 12
    assert rows[1].ts == dt.datetime(2025, 2, 3, 14, 27, 51)
    assert rows[6].ts is None and rows[6].user_id == -5


def test_rating_parsing(spark):
    rows = {r.seq: r for r in logs.parse_rating_events(_log(spark)).collect()}
    assert rows[2].ts == dt.datetime(2025, 2, 4, 22, 59) and rows[2].user_id == 7
    assert rows[2].rating == 5
    assert rows[3].user_id is None and rows[3].movie_id == "12"


def test_request_parsing(spark):
    rows = {r.seq: r for r in logs.parse_request_events(_log(spark)).collect()}
    assert rows[7].host == "host-a:8082" and rows[7].status == 200
    assert rows[7].items == ["a", "b", "c"] and rows[7].latency_ms == 74.0
    assert rows[8].status == 500 and rows[8].items is None and rows[8].latency_ms == 0.0


def test_times_do_not_depend_on_the_session_zone(spark):
    from reelflow.functions.text import month_label
    from pyspark.sql import functions as F
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = (logs.parse_watch_events(_log(spark)).where("seq = 1")
             .select(F.unix_seconds("ts").alias("s"), month_label(F.col("ts")).alias("m"))
             .first())
        assert r.s == int(dt.datetime(2025, 2, 3, 14, 27, 51,
                                      tzinfo=dt.timezone.utc).timestamp())
        assert r.m == "2025-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_log_file_and_csv_readers(spark, tmp_path):
    from reelflow.sources import files
    log = tmp_path / "log.txt"
    # Made-up log lines for the test.
    log.write_text("2025-02-03T14:27:51,1,GET /data/m/x+2001/3.mpg\n"
                   "2025-02-03T14:28:51,1,GET /rate/x+2001=4\n")
    lines = files.read_log_file(spark, str(log))
    assert logs.parse_watch_events(lines).count() == 1
    assert logs.parse_rating_events(lines).first().rating == 4
    csv = tmp_path / "t.csv"
    csv.write_text("a,b\n1,x\n2,y,extra\nz,w\n")
    got = files.read_csv(spark, str(csv), "a int, b string", drop_malformed=True)
    assert [tuple(r) for r in got.collect()] == [(1, "x")]
