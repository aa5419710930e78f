"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it runs inside whole-stage code generation on the executors.
"""

from cradle.functions.text import clean_value, WHITESPACE_CLASS
from cradle.functions.hashing import hash_bucket, hash_hex
from cradle.functions.vectors import vector_problem, euclidean_distance

__all__ = [
    "clean_value",
    "WHITESPACE_CLASS",
    "hash_bucket",
    "hash_hex",
    "vector_problem",
    "euclidean_distance",
]
