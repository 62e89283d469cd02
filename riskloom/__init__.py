"""riskloom: risk scoring for insurance claims, card payments and device telemetry on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (bucket aggregates, trailing
features, scorecards, alerts, feature tables, monitoring) plus Structured Streaming jobs that
run the same operators over a message log.  ``riskloom.plans`` binds the operators to tables
stored as Parquet under one folder and is the entry point for batch runs.
"""

__version__ = "0.1.0"
