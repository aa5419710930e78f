"""End-to-end jobs over named tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily, except where
a job's purpose is to write a table (then the written table is returned, read
back).  Where a job's result can be stated in SQL, the module holds that SQL
as a constant named ``<JOB>_SQL``; it is written for DuckDB over the same
tables and serves as an independent check in the tests.

* :mod:`cradle.plans.applications` -- current applications, normalisation, splits.
* :mod:`cradle.plans.intake`       -- intake files: parsing, validation, encoding, benchmarks.
* :mod:`cradle.plans.points`       -- vector checks and k-NN over feature points.
* :mod:`cradle.plans.bayes`        -- Naive Bayes on applications and orders.
* :mod:`cradle.plans.runs`         -- evaluation of stored prediction runs.
"""
