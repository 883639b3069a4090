"""City-comparison analytics on Spark.

The package turns raw civic tables (vital statistics, facility lists,
departmental reports, air-quality readings) and tables of user requests into
conformed tables, persona-weighted city scores, salary conversions, model
predictions and BI exports.  Every operator is a function from DataFrames to
DataFrames; the jobs in ``metrolens.plans`` wire them to Parquet tables.
"""

__version__ = "0.1.0"
