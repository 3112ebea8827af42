"""Trip analytics on Spark: ingest, warehouse, reports, quality checks and streams.

The package turns raw taxi and for-hire trip files into a star schema and
reports, expressed as DataFrame and Spark SQL plans so that Catalyst and AQE
choose the physical strategy.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
