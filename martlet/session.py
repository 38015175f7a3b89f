"""Session settings and the shared work folder.

Jobs never pick a machine-local temporary folder: anything they persist
(stored tables, stream checkpoints, lineage cuts) goes under the shared folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from actual
# sizes and splits skewed partitions, and Parquet timestamps without zone stay
# zone-less.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "martlet") -> SparkSession:
    """A local session with the recommended settings (for tests and trials)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``); a local-mode
    session, whose only machine is the shared one, gets a fresh folder when
    none is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martlet-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "martlet", f"{name}-{uuid.uuid4().hex[:12]}")


def store_root(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the tables that jobs over ``tables_dir`` store.

    It follows from the two paths alone, so later calls, and later sessions with
    the same ``spark.checkpoint.dir``, find the tables again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(root, "martlet", f"mart-{source}")


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and let later actions read the stored result.

    Used for intermediates that a job reads several times (a check, then the
    load).  The rows go to the shared checkpoint folder, so the lineage is cut
    and a lost executor costs a re-read, not a recomputation from the inputs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
