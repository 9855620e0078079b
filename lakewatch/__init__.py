"""Page-view monitoring on Spark.

Monitors are predicates over rows of a nested page-view table. For each monitor and day the
library counts distinct page views per app version, sums them, compares the total with the
thresholds of a check catalog, explains each gap in words and writes routed alerts. The same
operators run for one day, a backfill over a date range or a stream, and every step is a
DataFrame plan, so Catalyst prunes columns and partitions and Spark spreads the work.

Layout:

* ``sources``   table schemas, readers, the result store, the alert outbox
* ``functions`` Column expressions: predicates, verdict texts, JSON codec, UTC time helpers
* ``operators`` DataFrame-to-DataFrame operators (monitors, checks, alerts, run log, ...)
* ``streaming`` Structured Streaming jobs with exactly-once sinks
* ``plans``     runnable jobs that take ``(spark, data_dir, ...)`` and return a DataFrame
"""

__version__ = "0.1.0"
