"""Where jobs keep their intermediate files.

Work folders live under the session's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which on a
cluster names a shared file system every executor can reach. Jobs never
fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises if none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint directory for one run of a job."""
    return f"{checkpoint_root(spark)}/recspark/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as Spark reports file paths."""
    fs, hadoop_path = _fs_path(spark, path)
    return str(fs.makeQualified(hadoop_path).toString())
