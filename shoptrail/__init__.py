"""shoptrail: clickstream analytics for e-commerce tracking logs on Apache Spark.

The library turns a raw JSON-lines tracking log into typed events, cuts each
visitor's timeline into browse-to-cart product paths, counts those paths, and
tallies impressions, views, cart adds and orders per user and product.  Every
operator is a DataFrame transformation built from Spark's own expressions, so
the same code runs in local mode and on a cluster.
"""

__all__ = ["schema", "session"]
