"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and a job
``(spark, data_dir) -> DataFrame`` that applies it to its whole table.
"""
