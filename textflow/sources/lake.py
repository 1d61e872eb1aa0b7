"""The processed lake: JSON Lines of packed envelopes under ``language=<l>/batch=<b>/``.

Streaming writers use Spark's file sink, whose ``_spark_metadata`` log lists the files of
committed batches; readers of the lake root see only those, so a batch replayed after a
crash never shows twice. Never append to a streaming lake root with a batch writer.
"""

from __future__ import annotations

import os
import re
import uuid
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from textflow.session import full_path, land, path_exists, put_file

# Target size of one lake file; larger folders are split into files of about this size.
TARGET_FILE_BYTES = 128 << 20

# Fresh lake roots are committed by their tasks: job commit then does not rename every
# folder one by one on the driver, and nobody reads the root before the job is done.
FRESH_ROOT_WRITE = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# What one line of a lake file holds, plus the two folder values.
LAKE_FILE = StructType([
    StructField("data", StringType()),
    StructField("language", StringType()),
    StructField("batch", StringType()),
])

# Lines that a repair moved to another folder also carry ``"moved":true``.
REPAIRED_FILE = StructType([*LAKE_FILE.fields, StructField("moved", BooleanType())])

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Characters that Spark writes as %XX in the names of folders.
_UNSAFE = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_tasks(spark: SparkSession) -> int:
    """Tasks for a write spread over many folders.

    Adaptive execution would merge a small shuffle into a few tasks, and a few tasks
    then create thousands of folders one after another; folder writes are bound by file
    creation, not bytes, so they keep the session's full parallelism.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def write_processed(df: DataFrame, root: str) -> None:
    """Append packed records (``language``, ``batch``, ``data``) to a batch-written lake,
    each folder in files of about 128 MB (see ``write_fresh_lake``)."""
    placed = _placed(df.select("data", "language", "batch"), TARGET_FILE_BYTES)
    placed.write.mode("append").partitionBy("language", "batch").json(root)


def write_fresh_lake(df: DataFrame, root: str, target_bytes: int = TARGET_FILE_BYTES,
                     marks: tuple[str, ...] = (), sizes: DataFrame | None = None) -> None:
    """Write packed records (``language``, ``batch``, ``data``) as a new lake root.

    Columns named in ``marks`` go into each line beside ``data`` where they are not null.
    ``sizes`` gives the bytes of ``data`` in each folder (``language``, ``batch``, ``n_bytes``,
    in any number of rows). Without it ``df`` is read once more to find them.

    A folder under ``target_bytes`` is written by one task as one file; a larger folder
    is split into ``ceil(bytes / target_bytes)`` files by hashing its lines, so a folder
    holding a large share of the lake is written by many tasks. Rows are copied unchanged.
    """
    spark, path = df.sparkSession, full_path(df.sparkSession, root)
    placed = _placed(df.select("data", *marks, "language", "batch"), target_bytes, sizes)
    if not path.startswith("file:"):
        placed.write.mode("errorifexists").options(**FRESH_ROOT_WRITE).partitionBy(
            "language", "batch").json(root)
        return
    if path_exists(spark, root):
        raise FileExistsError(root)
    # On a mounted disk Hadoop starts a process for every file and folder, to set its
    # permissions. With a folder for every few records that takes most of the time, so
    # tasks write these files themselves.
    lines = placed.select("language", "batch", F.to_json(F.struct("data", *marks)).alias("line"))
    lines.mapInArrow(_write_folders(path.removeprefix("file:")), "n_rows long").agg(F.sum("n_rows")).collect()
    put_file(spark, f"{root}/_SUCCESS", b"")


def _placed(df: DataFrame, target_bytes: int, sizes: DataFrame | None = None) -> DataFrame:
    """Lake rows dealt to the tasks that write them, folder by folder.

    Reads ``df`` twice, for folder sizes and for the data, or once if the sizes are given.
    """
    spark = df.sparkSession
    # Both null and the empty text belong in the default folder.
    folder = {c: F.nullif(c, F.lit("")) for c in ("language", "batch")}
    if sizes is None:
        sizes = df.select("language", "batch", F.octet_length("data").alias("n_bytes"))
    df = df.withColumns(folder)
    sizes = land(sizes.withColumns(folder).groupBy("language", "batch").agg(F.sum("n_bytes").alias("_bytes")),
                 "folder-sizes")
    # Folders of some size have tasks of their own, one for each file, so that no task gets
    # several of them. There are at most 8 for each target size of data.
    files = F.ceil(F.col("_bytes") / target_bytes)
    large = sizes.where(F.col("_bytes") * 8 > target_bytes).select(
        F.col("language").alias("_l"), F.col("batch").alias("_b"), files.alias("_files"),
        (F.sum(files).over(Window.orderBy("language", "batch")) - files).alias("_first"))
    large = land(large, "large-folders")
    own = int(large.agg(F.sum("_files")).first()[0] or 0)
    # The others share at least as many tasks as the session runs.
    total = sizes.agg(F.sum("_bytes")).first()[0] or 0
    shared = max(write_tasks(spark), -(-int(total) // target_bytes))
    joined = df.join(F.broadcast(large), df["language"].eqNullSafe(large["_l"]) & df["batch"].eqNullSafe(large["_b"]), "left")
    task = F.coalesce(F.col("_first") + F.pmod(F.xxhash64("data"), "_files"),
                      own + F.pmod(F.xxhash64("language", "batch"), F.lit(shared))).cast("int")
    dealt = joined.select(*df.columns, task.alias("_task")).repartitionById(own + shared, F.col("_task"))
    return dealt.drop("_task").sortWithinPartitions("language", "batch")


def _folder(name: str, value: str | None) -> str:
    """The folder of a value, named as Spark names it."""
    escaped = _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", value or "")
    return f"{name}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def _write_folders(root: str):
    """Per task, write lines that come folder by folder, one file for each folder.

    A file has the same name however often its task runs and is moved into place when it is
    complete, so a repeated task replaces what it wrote before.
    """

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext
        file_name = f"part-{TaskContext.get().partitionId():05d}.json"
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("language", "batch", "line"))))
        n = 0
        for (language, batch), lines in groupby(rows, key=lambda row: row[:2]):
            folder = f"{root}/{_folder('language', language)}/{_folder('batch', batch)}"
            os.makedirs(folder, exist_ok=True)
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            with open(unfinished, "w", encoding="utf-8", newline="") as f:
                for row in lines:
                    f.write(row[2] + "\n")
                    n += 1
            os.replace(unfinished, f"{folder}/{file_name}")
        yield pa.RecordBatch.from_pydict({"n_rows": [n]})
    return run


def read_lines(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The lines of a lake root with their folder values.

    Spark would list the folders with up to 10,000 tasks for each language, most of them
    for a handful of folders. A few tasks per core list any number of folders sooner.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(schema).json(root)
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows: ``data``, folder values ``language`` and ``batch``, and ``file_name``."""
    df = read_lines(spark, root, LAKE_FILE)
    return df.select("data", "language", "batch", F.col("_metadata.file_name").alias("file_name"))
