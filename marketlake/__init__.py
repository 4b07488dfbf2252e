"""Marketplace sales warehouse on Apache Spark.

Raw marketplace exports (orders, items, payments, reviews, customers, sellers,
products and category translations) are cleaned into staging tables, loaded
into an insert-only star schema, and summarised by sales reports returned as
Spark DataFrames.  Sub-packages:

* ``sources``   -- reading exports and landed CSV files with declared schemas
* ``operators`` -- staging, surrogate keys, dimensions, the fact, data checks
* ``functions`` -- column expressions shared by reports (GMV, exact rounding)
* ``plans``     -- reports, the warehouse refresh and analytical jobs
* ``streaming`` -- Structured Streaming jobs over the same exports
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
