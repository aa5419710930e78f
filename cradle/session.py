"""Session-level helpers: the shared working folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be sent to every task as a
# broadcast.  Beyond it, joins fall back to shuffles.
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  When
    it is unset and the session runs in local mode, a fresh folder is made and
    recorded in the session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if root:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(root)
    else:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        root = tempfile.mkdtemp(prefix="cradle-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, *inputs: str, stable: bool = False) -> str:
    """Folder under the shared checkpoint root for tables written by ``job``.

    With ``stable`` the folder depends only on the job name and its input
    paths: a rerun over the same inputs replaces the job's earlier output
    (result tables) or resumes from it (stream checkpoints).  Otherwise every
    call gets a fresh folder, so intermediate tables written by one call never
    replace files that a DataFrame from an earlier call still reads.

    Local input paths count as absolute ones; a path with a scheme
    (``s3://``, ``hdfs:/``) is taken as written.
    """
    full = [p if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", p) else os.path.abspath(p) for p in inputs]
    digest = hashlib.sha1("\x00".join(full).encode()).hexdigest()[:12]
    path = f"{checkpoint_root(spark)}/cradle/{job}/{digest}"
    return path if stable else f"{path}/run-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def has_at_most(df: DataFrame, n: int) -> bool:
    """True when ``df`` has at most ``n`` rows.

    A plain count: every partition counts its own rows and only those counts
    are combined.  (A limit before the count would be planned as a shuffle of
    up to ``n`` rows from every partition into a single task.)
    """
    return df.count() <= n


def broadcast_if_small(df: DataFrame, n: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it provably has at most ``n`` rows.

    Otherwise the DataFrame is returned unchanged and the join is planned as
    a shuffle join (with adaptive skew handling).
    """
    return F.broadcast(df) if has_at_most(df, n) else df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, replacing any earlier content, and
    return the table read back.  Reading back cuts the lineage, so later
    stages restart from the written files after an executor loss."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
