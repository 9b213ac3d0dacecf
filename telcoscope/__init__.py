"""telcoscope: subscriber churn, billing, usage and complaint analytics on Apache Spark.

Every report is a lazy DataFrame built from Spark's own functions, so Catalyst prunes
columns, pushes filters into the Parquet scan and plans the shuffles.  Modules:

- ``sources``   reading, typing and writing the subscriber tables (Parquet and CSV)
- ``functions`` column expressions shared by the reports: exact half-up rounding,
  canonical category values, hash-based random draws and display formats
- ``operators`` reusable relational building blocks: repeated-delivery removal,
  skew-aware fact/dimension joins, approximate sketches and data-quality checks
- ``plans``     the business reports, KPIs, dashboard datasets, the churn model,
  batch ingest, rollups and synthetic data generation
- ``streaming`` Structured Streaming versions of the live reports and ingest
- ``jobs``      one ``(spark, data_dir)`` entry point per report, reading the stored tables
"""

__version__ = "0.1.0"
