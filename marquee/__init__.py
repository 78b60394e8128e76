"""marquee: Spark-native analytics for a movie site.

Click streams are decoded and counted in event-time windows (batch or
Structured Streaming) to rank trending titles; explicit ratings train an ALS
recommender whose top picks live in a keyed per-user store; the catalogue,
ratings and store are profiled and audited.  Every operator is a
``DataFrame -> DataFrame`` function built on Spark SQL and MLlib; the
``plans`` package composes them into runnable jobs over a folder of tables.
"""

__version__ = "0.1.0"
