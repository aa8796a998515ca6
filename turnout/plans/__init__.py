"""End-to-end jobs over a directory of input tables: ``job(spark, data_dir)`` returns a DataFrame.

Jobs that write tables or reports also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that take ``strict`` write invalid input rows to a ``quarantine``
table there, and then fail on them if ``strict`` is set. Other jobs drop invalid rows.

Persisted tables store tags as arrays. Returned rows are flat, with comma-separated tags.
"""
