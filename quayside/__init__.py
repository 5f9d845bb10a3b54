"""quayside: publish data products with Spark.

Reads file drops and database tables, reshapes them with column maps and SQL
views, checks them against type, width and key contracts, publishes them to
catalog tables or databases in full or incrementally, reconciles source with
target and evolves published tables through numbered versions.

Every job is a function over DataFrames; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
