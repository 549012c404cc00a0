"""Session helpers: table paths and the shared work folder.

Jobs that persist state (published models, baselines, streaming checkpoints,
merged tables) write under the folder the cluster names in
``spark.checkpoint.dir``.  In local mode, when no folder is configured, a fresh
one is created so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def work_dir(spark: SparkSession) -> str:
    """Root of the shared work folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set and Spark runs in local mode is a new folder made and
    registered as the checkpoint folder; on a cluster an unset folder is an
    error, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    made = tempfile.mkdtemp(prefix="callwise-")
    sc.setCheckpointDir(made)
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to a new folder under the work root.  Unlike a
    checkpoint, the files are compressed column by column."""
    path = f"{work_dir(df.sparkSession)}/callwise/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def source_key(path: str) -> str:
    """Short stable name for a source folder, used to keep per-source state apart."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


def state_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder under the work root for state derived from the tables in ``data_dir``."""
    return "/".join([work_dir(spark), "callwise", source_key(data_dir), *parts])


def run_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A fresh folder for one run's output under ``state_path(...)``.

    Every run writes into its own folder, named by the time and a random
    suffix, so a new result supersedes earlier ones without deleting them.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{state_path(spark, data_dir, *parts)}/run={stamp}-{uuid.uuid4().hex[:8]}"


def complete_runs(spark: SparkSession, root: str, part: str = "") -> list[str]:
    """Output folders of finished runs under ``root``, oldest first.  A run that
    broke off has no success marker and is passed over."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    outputs = [f"{root}/{n}/{part}".rstrip("/") for n in names if n.startswith("run=")]
    return [o for o in outputs if path_exists(spark, f"{o}/_SUCCESS")]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Streaming read of table ``name``: a folder of Parquet files is watched
    as is; a single Parquet file is watched through its parent folder with a
    file-name filter, so files landing under that name are picked up."""
    path = table_path(data_dir, name)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
