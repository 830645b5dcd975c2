"""tillcast: demand forecasting over store x SKU daily series on Apache Spark.

The package turns raw point-of-sale lines into a daily panel, builds lag,
trailing-mean and calendar features and forward labels, trains a global
boosted-tree model and a per-series seasonal baseline, scores both against
actual demand, gates and publishes models, and serves predictions in batch
and as a stream. Every step is a DataFrame transformation, Spark SQL, an
MLlib stage or a Structured Streaming query.

Subpackages:
    sources    readers with declared schemas, the synthetic panel, writers
    functions  column expressions (calendar, hashed draws, JSON checks)
    operators  DataFrame -> DataFrame building blocks
    plans      composed jobs taking (spark, data_dir)
    streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"
