"""Bootstrap interval for the difference in accuracy of two prediction runs."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

DRAWS = 100_000
_SCHEMA = "run_a string, run_b string, n_common bigint, diff double, low double, high double"


def difference_interval(n: int, only_a: int, only_b: int, seed: int, level: float = 0.95, draws: int = DRAWS) -> tuple[float, float, float]:
    """Difference in accuracy over ``n`` cases, and the interval that holds ``level`` of all resamples.

    A case adds 1 where only the first run is right, -1 where only the second is, else 0.
    So the difference of a resample depends on how often each kind is drawn, and these
    numbers are drawn at once, which is the same as drawing ``n`` cases one by one.
    """
    kinds = np.random.Generator(np.random.PCG64(seed)).multinomial(n, [only_a / n, only_b / n, (n - only_a - only_b) / n], draws)
    low, high = np.quantile((kinds[:, 0] - kinds[:, 1]) / n, [(1 - level) / 2, (1 + level) / 2])
    return (only_a - only_b) / n, float(low), float(high)


def _intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for r in batch.itertuples(index=False):
            seed = zlib.crc32(f"{r.run_a}\n{r.run_b}".encode())
            rows.append((r.run_a, r.run_b, r.n_common, *(difference_interval(r.n_common, r.only_a, r.only_b, seed) if r.n_common else (None,) * 3)))
        yield pd.DataFrame(rows, columns=[f.split()[0] for f in _SCHEMA.split(", ")])


def difference_intervals(pairs: DataFrame) -> DataFrame:
    """``diff, low, high`` for each pair of runs, counted as ``run_a, run_b, n_common, only_a, only_b``.

    The draws are seeded by the names of the runs, so a pair always gets the same
    interval.  Without common cases all three are NULL.
    """
    return pairs.select("run_a", "run_b", "n_common", "only_a", "only_b").mapInPandas(_intervals, _SCHEMA)
