"""Predefined ingestion jobs for customer account data.

Each plan takes a SparkSession and the directory containing the source tables (see
:mod:`loadbay.plans.desk`), and returns a DataFrame. Plans that write output use a new directory
under ``spark.checkpoint.dir`` and return the data read back from it.

Where a plan can be expressed in SQL, a constant next to it holds the equivalent DuckDB query.
"""
