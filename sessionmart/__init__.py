"""Session analytics and dependable table loading on Spark.

The package computes first- and last-touch channel attribution, revenue per
user, monthly channel conversion and revenue, and monthly active users; loads
tables by full refresh or keep-latest upsert, in batches or from a stream of
files; and publishes summary tables only after their input and output checks
pass.  Everything is expressed with Spark's DataFrame, SQL and Structured
Streaming APIs so that Catalyst plans it and the work scales out.

Layout:

* ``sources``    readers: tables, landed CSV bodies, price fetches, JDBC.
* ``functions``  column expressions: month labels, safe ratios, dates.
* ``operators``  reusable DataFrame operators: session joins, keep-latest,
                 skew-safe per-group values and distributed row numbers.
* ``plans``      the analytic queries, loads, checks and summary builds.
* ``sinks``      table lifecycle: create, append, snapshot, staged replace.
* ``streaming``  file-stream upsert and full refresh with checkpoints.
* ``jobs``       one entry point per job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
