"""Where jobs write their tables, and helpers that depend on the session.

Written tables go under the shared folder named by ``spark.checkpoint.dir``
so that every executor can read them back and a lost executor never takes
a result with it.  On a cluster that setting must be present; only a
``local`` session without it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of this session: ``spark.checkpoint.dir``, or the context's checkpoint folder."""
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not named and not (context.master or "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="sylva-"))
    return (named or context.getCheckpointDir()).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/sylva/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partitions: int | None = None, by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at the new path ``path`` and return it read back.

    Reading the written files cuts the lineage, so later stages restart
    from the table rather than from the raw feed after a failure.  An
    existing path is never replaced: the write fails instead.  ``by`` names the
    columns that divide the table into folders.
    """
    out = df if partitions is None else df.coalesce(partitions)
    out.write.mode("errorifexists").partitionBy(*(by or [])).parquet(path)
    return df.sparkSession.read.parquet(path)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and ``path`` in its terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete the folder ``path``.  Callers pass only folders that they made themselves."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)
