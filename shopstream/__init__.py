"""shopstream: clickstream analytics on Spark.

Loads raw browsing, search and catalog exports, flattens and de-duplicates
events, assembles ordered sessions, checks data quality, labels carts as
purchased or abandoned, and trains, applies and evaluates purchase-intent and
next-item recommendation models. Every operator is a function from DataFrames
to DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
