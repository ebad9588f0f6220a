"""Named queries over a lender's data folder, each a function of `(spark, data_dir)`.

The folder holds one Parquet table per name, such as `loans.parquet`. A query that runs a job gives
it a new output folder in the cluster's shared storage. Modules ending in `_sql` reimplement queries
in DuckDB SQL as an independent reference for the tests.
"""
