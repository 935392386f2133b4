"""Defaults shared by the jobs. Every job takes these as keyword arguments."""

import datetime as _dt

# The twenty genres the models know, in the catalog's own spelling.
CONFIGURED_GENRES = (
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary",
    "Drama", "Family", "Fantasy", "Foreign", "History", "Horror", "Music",
    "Mystery", "Romance", "Science Fiction", "TV Movie", "Thriller", "War",
    "Western",
)

_UTC = _dt.timezone.utc

# Ratings at or after this instant form the "recent" training window.
RECENT_CUTOFF = _dt.datetime(2025, 2, 1, tzinfo=_UTC)

# Online evaluation splits the interaction table here into past and future.
REPLAY_THRESHOLD = _dt.datetime(2025, 2, 8, tzinfo=_UTC)

# Last reset of the A/B router's counters.
AB_STATS_SINCE = _dt.datetime(2025, 2, 15, tzinfo=_UTC)

# Drift is flagged when a divergence or activity change is strictly above this.
DRIFT_THRESHOLD = 0.3

# Upper bounds (seconds) of the request latency histogram; +Inf is implied.
LATENCY_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0,
                   2.5, 5.0, 7.5, 10.0)
LATENCY_BUCKET_LABELS = ("0.005", "0.01", "0.025", "0.05", "0.075", "0.1",
                         "0.25", "0.5", "0.75", "1", "2.5", "5", "7.5", "10")

TOP_N = 20
HYBRID_TOP_N = 10
SIM_DECIMALS = 9
