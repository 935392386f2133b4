"""Session helpers: a shared work folder for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_CONF = "reelflow.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be set by the deployment: every executor and the
    driver see it, so checkpoints and intermediate tables survive the loss of
    an executor. Only a local session without the setting gets a private
    folder, as tests and notebooks need one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach")
        configured = tempfile.mkdtemp(prefix="reelflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder that job outputs go under: ``reelflow.output.dir`` if set, else
    a ``reelflow-output`` folder beside the checkpoints."""
    configured = spark.conf.get(_OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/reelflow-output"


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used where a plan would otherwise be recomputed many times or grow with
    each iteration. Reliable checkpoints survive executor loss, unlike
    cached or locally checkpointed blocks.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Parts:
    """Rows that a loop finishes step by step, appended to one table in the shared folder.

    The table is read once at the end, so its reader has no part in how each step's
    rows were made or partitioned.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{checkpoint_dir(spark).rstrip('/')}/parts-{uuid.uuid4().hex}"
        self.schema = None

    def add(self, df: DataFrame) -> None:
        self.schema = self.schema or df.schema
        df.select(*(df[f.name].cast(f.dataType) for f in self.schema)).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as Parquet, which takes a fraction of the space of
    :func:`cut_lineage`. For large tables, if no later step gains from how they are partitioned."""
    parts = Parts(df.sparkSession)
    parts.add(df)
    return parts.read()
