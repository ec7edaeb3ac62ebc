"""Intermediate tables in the cluster's shared checkpoint folder.

A job that reads an intermediate result several times writes it once as Parquet. The files
survive the loss of executors and cut the plan's lineage. They lie in a folder that this
process creates for itself; ``remove_intermediate_tables`` deletes that folder again.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_folders: dict[str, str] = {}


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir.

    Where none is set, a new local folder serves a session that runs on one machine alone; on a
    cluster its executors could not see each other's files, so that is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        folder = "file://" + tempfile.mkdtemp(prefix="apothecary-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def written(table: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared folder and returns it as read back from there."""
    spark = table.sparkSession
    application = spark.sparkContext.applicationId
    if application not in _folders:
        _folders[application] = f"{checkpoint_folder(spark)}/tables-{uuid.uuid4().hex}"
    path = f"{_folders[application]}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def remove_intermediate_tables(spark: SparkSession) -> None:
    """Deletes the tables this process has written; results that still read them fail then."""
    folder = _folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
