"""feedlink: keyed event-feed correlation and enrichment on Apache Spark.

The library reads raw keyed topic logs (Avro or JSON framed records), types
them, correlates related events within a time band, enriches matches with the
point-in-time value of a changelog, and republishes the results. Every job is
a plain DataFrame function, so the same operators run over batch tables and
Structured Streaming sources.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
