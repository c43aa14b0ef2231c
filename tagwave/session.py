"""Session settings and the shared working folder.

Every job calls :func:`prepare` first. It pins the session time zone to UTC,
so that window bounds, hours and the text dates of stored documents mean
the same on every cluster, and enables adaptive execution with skew-join
handling, which matters because one hashtag can hold a large share of all
rows.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on and return the session."""
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor can
    reach; the job refuses to run without it. Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write intermediate tables"
        )
    root = tempfile.mkdtemp(prefix="tagwave-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write an intermediate table once to the checkpoint folder and read it
    back, so that several branches of a plan reuse it instead of each
    recomputing it from the input, and a lost executor does not send the
    job back to the input."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Like ``materialize``, for many rows of few numbers: they are written in
    columns, which takes a fraction of the room that whole rows need."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
