"""Physical plans stay JVM-side, never pair all rows, and prune the scan."""

import importlib
import os
import re

import pytest

JOBS = [
    ("ingest", "validate_log"), ("ingest", "parse_request_events"),
    ("interactions", "common_entities"), ("lookups", "build_movie_catalog"),
    ("models", "user_similarity"), ("models", "nearest_neighbors"),
    ("models", "item_similarity"), ("serving", "hybrid_scores"),
    ("serving", "exclude_seen"), ("evaluation", "ranking_metrics"),
    ("drift", "detect_drift"), ("monitoring", "live_recall"),
    ("monitoring", "availability"), ("monitoring", "counter_utilization"),
    ("experiments", "variant_summary"),
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(spark, module, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = getattr(importlib.import_module(f"reelflow.plans.{module}"), name)(spark, d)
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS)
def test_plan_is_jvm_side_without_pairing_all_rows(spark, module, name):
    plan = _plan(spark, module, name)
    assert not [f for f in FORBIDDEN if f in plan]


def test_log_scan_reads_only_needed_columns(spark):
    plan = _plan(spark, "ingest", "validate_log")
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("topic" not in s and "broker_ts" not in s for s in schemas)


def test_fetch_filters_reach_the_scan(spark):
    plan = _plan(spark, "lookups", "user_table")
    assert "PushedFilters: [IsNotNull(status_code), EqualTo(status_code,200)]" in plan
