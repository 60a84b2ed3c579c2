"""End-to-end jobs over the stored tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet
tables and returns a lazy DataFrame. Parameters default to an example
selection so every job can be run as is; pass your own for real use.
Where a job's result can be stated in SQL, the SQL sits beside it as a
constant, written for DuckDB over views named after the tables; the
tests compare the two.
"""
