"""reelflow: recommendation analytics for a movie streaming service, on Spark.

The library turns the raw activity topic and lookup-service replies into a
validated interaction table, fits user and movie similarity, produces
collaborative, content-based and hybrid top-N lists for every user at once,
evaluates them offline and by replay, watches data drift and live request
streams, and analyses A/B experiments.

Layout:

* ``functions``  - column expressions shared by the operators
* ``sources``    - table loading, the activity stream, lookups and sinks
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - whole jobs taking ``(spark, data_dir)``
* ``streaming``  - Structured Streaming monitors and ingestion
"""

__version__ = "0.1.0"
