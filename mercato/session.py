"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "mercato") -> SparkSession:
    """A local session for development and tests; clusters bring their own."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, for checkpoints and stored tables.

    This is ``spark.checkpoint.dir`` itself, so what is stored there is found again by the
    next process. Where it is unset, a local session gets a new temporary folder; a session
    on a cluster must configure one, as its machines share no temporary folder.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not folder and current:
        return current
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="mercato-")
    if not current:
        sc.setCheckpointDir(folder)
    return folder if sc.getConf().get("spark.checkpoint.dir", None) else sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession, name: str = "warehouse") -> str:
    """Root of the warehouse tables: ``mercato.warehouse.dir`` or a folder under the shared dir."""
    configured = spark.conf.get("mercato.warehouse.dir", None)
    if configured:
        return configured
    return os.path.join(shared_dir(spark), name)
