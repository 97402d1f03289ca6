"""shelfspark: product catalog ingest, integrity and review analytics on Spark.

The library reads raw multi-line product metadata dumps, normalises them into
seven catalog tables, merges new batches under key and reference checks, and
answers analytical questions over products, similar-product links, category
paths and customer reviews. Every job is a Spark DataFrame plan.
"""

__version__ = "0.3.0"
