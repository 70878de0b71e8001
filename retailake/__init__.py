"""Retail lakehouse analytics on Apache Spark.

Land store, web and app sales in a raw (Bronze) layer; clean, validate,
deduplicate and enrich them (Silver); derive business tables (Gold) such as
daily KPIs, rankings, year-over-year growth, inventory cover, margins,
customer scores and basket rules; run live dashboards with Structured
Streaming; and keep tables healthy with history, compaction and clustering
jobs over Parquet.

Every operator is a plain ``DataFrame -> DataFrame`` function built from the
public DataFrame, Spark SQL, Structured Streaming and MLlib APIs.
"""

__all__ = ["session"]
