"""Movie-rating analytics on Spark: ingest, explore, model, evaluate and recommend."""

__version__ = "0.1.0"
