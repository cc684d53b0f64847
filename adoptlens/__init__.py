"""adoptlens: package-adoption analytics on Spark.

Turns raw package download logs, repository event logs and archives of dated top-N
snapshots into monthly time series, and answers questions about them: which segment
grows fastest, when growth took off, where the lead changed hands and how attention
(stars) compares with real usage (installs).  An unobserved month is always missing,
never zero.

Layout:
    sources/    table readers with declared schemas, snapshot parsers, sinks
    functions/  column expressions (UTC months, name normalisation, size-checked broadcast)
    operators/  DataFrame -> DataFrame building blocks (rollups, replay, report, series, ...)
    plans/      end-to-end jobs that read a folder of tables and return a result DataFrame
    streaming/  Structured Streaming and incremental versions of the rollups
"""

__version__ = "0.1.0"
