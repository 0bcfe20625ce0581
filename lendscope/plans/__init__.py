"""Named jobs: each reads the tables below a root folder and returns a DataFrame.

Every job has the signature `job(spark, root) -> DataFrame`, where `root` holds the
tables as `<name>.parquet`. Where a job's result can be stated in SQL, the SQL
sits beside it as a module constant named after what it computes; the tests run
it in DuckDB over the same files and compare.
"""
