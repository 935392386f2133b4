"""Structured Streaming jobs over the activity topic.

Every stream counts a record once, however late it or a copy of it comes, and writes to
sinks that are exactly-once across restarts from its checkpoint.
"""
