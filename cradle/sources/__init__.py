"""Readers, validators and sinks for the raw tables.

* :mod:`cradle.sources.tables` -- reading named Parquet tables.
* :mod:`cradle.sources.intake` -- parsing and validating headerless CSV intake lines.
* :mod:`cradle.sources.points` -- checking labelled and query vectors.
* :mod:`cradle.sources.sinks`  -- writing result tables and reading them back.
"""
