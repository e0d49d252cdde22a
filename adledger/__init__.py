"""adledger: advertising-report loads and cross-network metrics on Spark.

The package reads raw ad-network and install-tracker reports (fetch log,
tracker ad and retention reports, raw tracker events, Google report files,
Facebook insights, Snapchat campaign listings and stats), normalises them to
shared daily fact tables, and joins spend to attributed installs.

Layout:

* ``functions`` -- column expressions (date parsing, micros, name tokens, ...)
* ``sources``   -- typed readers for the input tables and report framing
* ``operators``  -- reusable DataFrame transforms (latest-wins, subtotals,
  device cohorts, account trees, top-k)
* ``sinks``      -- partition-scoped table writes (replace, upsert, text export)
* ``plans``      -- the loading jobs and reports, one function per result
* ``streaming``  -- Structured Streaming versions of the event and upsert jobs
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
