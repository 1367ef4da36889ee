"""Process analytics for batch cookers (vacuum pans) on Apache Spark.

The package turns controller frames into readings (RAW), curates them with
date, time-of-day text and work shift (CURATED), keeps per-shift KPIs current
as new and late readings arrive, and carries the history through daily CSV
exports into BRONZE, SILVER and lake-gold tables.  Every step is a DataFrame
plan: scans, filters, joins, aggregates and partitioned writes that Catalyst
plans and Spark runs across the cluster.

Layout:

* ``functions`` - column expressions (shift calendar, time text, frame
  decoding, safe file names, rounding).
* ``operators`` - DataFrame -> DataFrame transforms (decode, curate, marks,
  KPIs, lake normalisation and enrichment, positions).
* ``sources`` - readers and writers for the tables the jobs keep.
* ``plans`` - the jobs that combine both, batch and report queries.
* ``streaming`` - the Structured Streaming forms of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
