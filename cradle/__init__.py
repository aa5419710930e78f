"""cradle: a Spark-native engine for classifying the rows of large tables.

It provides exact k-nearest-neighbour search and voting, categorical Naive
Bayes, and the work around them: reading and validating raw inputs, keeping
one current row per entity, encoding categories, reproducible hash splits and
accuracy reports.  Every operator takes and returns DataFrames, so the data
stays on the cluster and results do not depend on how the input is
partitioned.

Layout:

* ``functions``  -- column expressions (value normalisation, hash buckets,
  vector checks, Euclidean distance).
* ``sources``    -- readers and validators for the raw tables, and sinks.
* ``operators``  -- the reusable operators: encoding, splits, dense ids,
  neighbour search and voting, Naive Bayes fit and scoring, evaluation.
* ``plans``      -- end-to-end jobs over named tables, built from operators.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
