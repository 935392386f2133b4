"""Enrichment by key: look up each distinct id with an external service.

Keys are de-duplicated, spread over partitions and fetched inside
``mapInPandas``, so lookups run on the executors in parallel, each task
pacing its own calls. The caller supplies the fetcher; :func:`http_fetcher`
calls a JSON service over HTTP. Replies are recorded as ``key, status_code,
body, fetched_at``; a failed call records a null status.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

REPLY_SCHEMA = "key string, status_code int, body string, fetched_at timestamp"

Fetcher = Callable[[str], tuple]


def http_fetcher(base_url: str, timeout_s: float = 3.0) -> Fetcher:
    """A fetcher that GETs ``<base_url>/<key>`` and returns (status, body)."""
    def fetch(key: str):
        url = f"{base_url.rstrip('/')}/{urllib.request.quote(key)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as r:
                return r.status, r.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None
    return fetch


def enrich_by_key(keys: DataFrame, key: str, fetch: Fetcher, partitions: int = 64,
                  pause_s: float = 0.0) -> DataFrame:
    """One recorded reply per distinct key. ``pause_s`` is the pause each
    task takes between calls, so the service sees at most ``partitions /
    pause_s`` calls per second."""
    distinct = (keys.select(keys[key].cast("string").alias("key"))
                .where("key IS NOT NULL").distinct().repartition(partitions, "key"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k in batch["key"]:
                status, body = fetch(k)
                rows.append((k, status, body, dt.datetime.now(dt.timezone.utc)))
                if pause_s:
                    time.sleep(pause_s)
            yield pd.DataFrame(rows, columns=["key", "status_code", "body", "fetched_at"])

    return distinct.mapInPandas(run, REPLY_SCHEMA)
