"""Reusable operators over DataFrames.

* :mod:`cradle.operators.current`     -- one current row per entity.
* :mod:`cradle.operators.domain`      -- canonical values and quality checks.
* :mod:`cradle.operators.split`       -- seeded hash splits and folds.
* :mod:`cradle.operators.ids`         -- dense row numbers in a global order.
* :mod:`cradle.operators.encode`      -- ordinal codes with a kept dictionary.
* :mod:`cradle.operators.naive_bayes` -- categorical Naive Bayes.
* :mod:`cradle.operators.knn`         -- exact k-nearest-neighbour search and votes.
* :mod:`cradle.operators.evaluate`    -- accuracy and per-class metrics.
"""
