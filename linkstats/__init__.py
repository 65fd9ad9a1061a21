"""linkstats: network-measurement analytics on Apache Spark.

Turns recorded speed tests, iPerf transfer legs, ping captures, HTTP transfer
logs and legacy CSV result archives into typed tables, collapses repeated runs
into one stored row per batch, and reports throughput, latency, jitter and
packet loss over time, by server and by file, in batch and with Structured
Streaming.

Layout:

* ``linkstats.functions`` - column expressions (unit conversions, time labels,
  text extraction, null handling).
* ``linkstats.sources`` - typed readers for the measurement tables and the
  CSV archive.
* ``linkstats.operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``linkstats.plans`` - whole jobs that take a session and a table folder.
* ``linkstats.streaming`` - the Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
