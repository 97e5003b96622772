"""The cluster's shared folder for intermediate tables and checkpoints.

Jobs that cut lineage (before iterative model fitting) or write tables
(enrichment, quarantine, exports) use the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Nothing is ever
written to a machine-local temporary folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set;
    otherwise a folder under the SQL warehouse, the other location a cluster
    names for tables every executor can reach.  On a cluster that warehouse
    must not be a folder on the machine's own disk, where executors would not
    find each other's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        _require_shared(warehouse, spark.sparkContext.master)
        base = f"{warehouse}/cutpoint-work"
    return base.rstrip("/")


def _require_shared(folder: str, master: str) -> None:
    """Raise unless every executor can reach ``folder``: with a local master all can, else not by a local path."""
    if not re.fullmatch(r"local(\[[^\]]*\])?", master) and re.match(r"file:|/", folder):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {folder} is on one machine")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the shared folder, cutting its lineage.

    Used before iterative work (model fitting) so that a lost executor costs
    a re-read of checkpoint files, not a re-run of the whole upstream plan.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of the shared folder, and a scan of it.

    Like :func:`materialize`, for tables that grow with the data: Parquet takes a
    fraction of a checkpoint's bytes, and later passes read only the columns they use.
    """
    path = shared_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
