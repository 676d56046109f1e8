"""Customer analytics and purchase-propensity scoring on Spark.

tillcast uses a retail transaction log to predict which existing customers will spend more than a threshold in a
target month.

``functions``  column expressions for months, monetary amounts, statistical moments and CSV fields
``sources``    readers and writers with explicit schemas
``operators``  DataFrame transformations: labels, RFM, cohorts, features, folds, metrics
``models``     cross-validated boosted trees and neural networks, trained on sharded data
``streaming``  Structured Streaming jobs that incrementally update stored tables
``plans``      ready-to-run jobs that read a folder of input tables

``propensity`` runs the end-to-end scoring pipeline, and ``feature_store`` stores the log and feature tables for reuse.
"""

__version__ = "0.1.0"
