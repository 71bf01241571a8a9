"""Whole intake jobs over the intake tables.

Each job is a function ``(spark, base)`` where ``base`` is the folder holding
the tables as ``{name}.parquet``; it returns the job's result DataFrame.  Jobs
that store results write them to a new folder per run below the session's
shared folder (``spark.checkpoint.dir``), replacing nothing, and return what
was written, read back.
Where a job's result can be stated in SQL, the module holds that SQL as a
constant named after what it computes, for tests against DuckDB.
"""
