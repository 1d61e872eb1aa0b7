"""Session helpers: UTC pinning, table access and shared scratch folders.

Every job in this package reads its inputs from a folder of Parquet tables and, when it
has to land intermediate results (stream sinks, checkpoints, object zones), writes them
under the cluster's shared checkpoint folder, never to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Envelope times without a zone are defined as UTC, and every day or hour bucket in the
    reports is a UTC bucket, so jobs pin the zone before they build their plans.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one Parquet table with a fixed schema.

    A table may be a folder of part files or a single file. The file stream source
    needs a folder, so a single file is read from its parent folder with a name filter.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, base = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a local
    session without the setting gets a fresh folder of its own, which is then recorded
    as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="textflow-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/textflow/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[5:], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark finds it on."""
    fs, hpath = _hadoop(spark, path)
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, hpath = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _hadoop(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


# Folders that this process created, the only ones it may delete.
_MADE: set[str] = set()


def note_made(path: str) -> None:
    """Remember that this process is about to create the folder ``path``."""
    _MADE.add(path)


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process created it; returns whether it did."""
    if path not in _MADE:
        return False
    fs, hpath = _hadoop(spark, path)
    fs.delete(hpath, True)
    _MADE.discard(path)
    return True


def put_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file in one step: readers find it whole or not at all. It must not exist."""
    fs, target = _hadoop(spark, path)
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    out.write(bytearray(content))
    out.close()
    if fs.exists(target) or not fs.rename(hidden, target):
        raise FileExistsError(path)


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used for a narrow derived table that several branches of one job read: without the
    cut, each branch would scan and derive it again from the input.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


def land(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once, into a Parquet table in the shared checkpoint folder.

    Unlike a checkpoint, the table tells Spark its true size, which matters where a join
    may broadcast it.
    """
    path = f"{scratch_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(df: DataFrame, folder: str) -> None:
    """Write one micro-batch's output as Parquet under ``folder``, exactly once.

    Each attempt writes its own ``attempt=<id>`` sub-folder. A replayed batch that finds
    the complete output of an earlier attempt (its ``_SUCCESS`` marker) writes nothing:
    the batch reads the same input and computes the same rows. An attempt that died left
    only Spark's temporary files, which readers skip, so nothing ever has to be deleted.
    """
    spark = df.sparkSession
    for name in list_names(spark, folder):
        if name.startswith("attempt=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return
    df.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")
