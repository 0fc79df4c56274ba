"""Rule-driven trade ETL on Spark: batch admission, rate grids, enrichment, a versioned store and workflows."""

__version__ = "0.1.0"
