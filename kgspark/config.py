"""Session-level helpers: reading input tables and finding the shared folder for outputs.

Every job that writes (triple tables, reject tables, reports, checkpoints) writes below the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared storage. Only a
local-mode session without that setting gets a private temporary folder, so tests and
single-machine runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or None while nothing has been written to ``path``. Any other
    failure is raised: an unreadable table is not an empty one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the master is
    local, a temporary folder is created and registered; on a cluster an unset value is an
    error, because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for checkpoints and outputs"
            )
        root = tempfile.mkdtemp(prefix="kgspark-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root.rstrip('/')}/rdd-checkpoints")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/kgspark-jobs/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Used by iterative jobs (closures, inference) so that plans and lineage stay short and
    a lost executor recomputes from the checkpoint rather than from the first round.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_round(df: DataFrame) -> DataFrame:
    """Write what one round of a loop found to the shared folder and read it back.

    Like :func:`cut_lineage`, but later plans know the true size. A checkpoint keeps the size that was
    estimated for its plan; where each round joins the one before, the estimates are multiplied and
    their digits double every round, until the driver's memory holds little else.
    """
    path = f"{job_dir(df.sparkSession, 'round')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
