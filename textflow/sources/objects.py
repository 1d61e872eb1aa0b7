"""Text object zones: one object per key, stored as a file at ``<zone>/<key>``.

Objects are listed, read and written on the executors through ``pyarrow.fs`` (local disk,
HDFS or an object store). Unlike Spark's ``binaryFile`` source a listing holds every object,
including empty ones and names starting with ``_`` or ``.``. Listing starts at one folder;
the folders found there are spread over all tasks and listed in turn, so neither the driver
nor one task goes through the keys of all folders. Content is read only when asked for.

Each task writes to a hidden folder of its own in the zone and moves every object into place,
so a reader never sees half an object and a second write of a key replaces it. Tasks that
create their files in one folder would wait for each other, which takes CPU time too.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from textflow.session import land
from textflow.sources.lake import write_tasks

FORMAT = "textflow_objects"
LISTING = "key string, content binary, size bigint, modified timestamp"
_TMP = ".textflow-tmp-"
_LISTED = "key string, size bigint, modified timestamp, is_folder boolean"
# Folder levels listed one by one and spread over all tasks; deeper ones are listed in full.
_LEVELS = 3
_LISTED_ROWS = 10_000
# Object bytes per reading task, and the most that a task holds before handing them on
# (one larger object is held whole).
_TASK_BYTES = 128 << 20
_FETCH_BYTES = 32 << 20


def _fs(root: str):
    import pyarrow.fs as pafs
    if root.startswith(("s3a://", "s3n://")):
        # Spark's S3 connector schemes name the same buckets as pyarrow's s3://.
        root = "s3://" + root.split("://", 1)[1]
    if "://" in root:
        fs, base = pafs.FileSystem.from_uri(root)
    else:
        fs, base = pafs.LocalFileSystem(), root[5:] if root.startswith("file:") else root
    return fs, base.rstrip("/")


def _may_hold(folder: str, prefix: str) -> bool:
    """Whether a folder can hold keys that start with ``prefix``."""
    return f"{folder}/".startswith(prefix) or prefix.startswith(f"{folder}/")


def _expand(root: str, prefix: str, recursive: bool):
    """Per Arrow batch, list the folders among the rows; objects pass through."""

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.fs as pafs
        fs, base = _fs(root)
        for batch in batches:
            folders = batch.filter(batch["is_folder"])["key"].to_pylist()
            yield batch.filter(pc.invert(batch["is_folder"]))
            for folder in folders:
                where = pafs.FileSelector(f"{base}/{folder}".rstrip("/"), recursive=recursive, allow_not_found=True)
                rows = []
                for info in fs.get_file_info(where):
                    key = info.path[len(base) + 1:]
                    is_folder = info.type == pafs.FileType.Directory
                    if posixpath.basename(key).startswith(_TMP) or (is_folder and recursive):
                        continue
                    if key.startswith(prefix) or (is_folder and _may_hold(key, prefix)):
                        rows.append({"key": key, "size": None if is_folder else info.size,
                                     "modified": info.mtime, "is_folder": is_folder})
                for at in range(0, len(rows), _LISTED_ROWS):
                    yield pa.RecordBatch.from_pylist(rows[at:at + _LISTED_ROWS], schema=batch.schema)
    return run


def _look_up(root: str):
    """Per Arrow batch of keys, size and time of each object; null where there is none."""

    def run(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs
        fs, base = _fs(root)
        for batch in batches:
            keys = batch["key"].to_pylist()
            infos = fs.get_file_info([f"{base}/{key}" for key in keys])
            found = [info if info.type == pafs.FileType.File else None for info in infos]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array([i and i.size for i in found], pa.int64()),
                 pa.array([i and i.mtime for i in found], pa.timestamp("us", "UTC"))], ["key", "size", "modified"])
    return run


def _fetch(root: str):
    """Per Arrow batch, read the bytes of each object named in ``source``.

    Objects are handed on whenever ``_FETCH_BYTES`` of them are held, so memory does not
    grow with the number of large objects in a batch.
    """

    def run(batches):
        import pyarrow as pa
        fs, base = _fs(root)

        def filled(part, contents):
            return pa.RecordBatch.from_arrays([part["key"], pa.array(contents, pa.binary()), part["size"],
                                               part["modified"]], ["key", "content", "size", "modified"])

        for batch in batches:
            start, contents, held = 0, [], 0
            for source, size in zip(batch["source"].to_pylist(), batch["size"].to_pylist()):
                content = None
                if size is not None:
                    with fs.open_input_stream(f"{base}/{source}") as f:
                        content = f.read()
                contents.append(content)
                held += size or 0
                if held >= _FETCH_BYTES:
                    yield filled(batch.slice(start, len(contents)), contents)
                    start, contents, held = start + len(contents), [], 0
            if contents:
                yield filled(batch.slice(start), contents)
    return run


class _Committed(WriterCommitMessage):
    def __init__(self, n: int):
        self.n = n


class _ZoneWriter(DataSourceArrowWriter):
    """Writes objects straight from Arrow batches, without a Python row for each."""

    def __init__(self, options):
        self.root = options["path"]

    def write(self, batches) -> _Committed:
        fs, base = _fs(self.root)
        n, folder = 0, None
        own = f"{base}/{_TMP}{uuid.uuid4().hex}"
        fs.create_dir(own, recursive=True)
        try:
            for batch in batches:
                for key, content in zip(batch["key"].to_pylist(), batch["content"].to_pylist()):
                    target = f"{base}/{key}"
                    parent = posixpath.dirname(target)
                    if parent != folder:
                        fs.create_dir(parent, recursive=True)
                        folder = parent
                    tmp = f"{own}/{_TMP}{n}"
                    with fs.open_output_stream(tmp) as f:
                        f.write(content or b"")
                    fs.move(tmp, target)
                    n += 1
        finally:
            fs.delete_dir(own)
        return _Committed(n)


class ObjectZone(DataSource):
    """Sink for objects: ``df.write.format("textflow_objects").mode("append").save(zone)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return LISTING

    def writer(self, schema, overwrite: bool):
        return _ZoneWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the ``textflow_objects`` data source known to the session.

    Spark looks data sources up in the session that is active in the calling thread. After a
    stream's micro-batches that can be a copy of the session, so the given one is made active.
    """
    spark.dataSource.register(ObjectZone)
    sessions = spark.sparkContext._jvm.org.apache.spark.sql.classic.SparkSession
    sessions.setActiveSession(spark._jsparkSession)


def key_problem(key: F.Column) -> F.Column:
    """Why a key cannot be stored: null or empty, absolute, or escaping the zone."""
    segments = F.split(key, "/")
    return (F.when(key.isNull() | (key == ""), "missing_key")
            .when(key.startswith("/"), "absolute_key")
            .when(F.array_contains(segments, ".."), "escapes_zone")
            .when(F.array_contains(segments, "") | F.array_contains(segments, "."), "bad_segment"))


def write_objects(df: DataFrame, zone: str) -> DataFrame:
    """Store rows of (``key``, ``content`` bytes) as objects; returns the rejected rows.

    Keys that escape the zone, and keys given more than once in one write (all their
    rows), are rejected with a ``reason`` instead of being written.
    """
    return _write_checked(df.select("key", "content", key_problem(F.col("key")).alias("reason")), zone)


def _write_checked(rows: DataFrame, zone: str) -> DataFrame:
    """Store the rows without a ``reason`` whose key is given once; returns the others."""
    # Keys given twice are found from the keys alone. They are written down first, so that
    # Spark knows the size of that (normally tiny) table when it plans the join.
    doubled = land(rows.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                   .select("key", F.lit("duplicate_key").alias("_dup")), "doubled-keys")
    checked = rows.join(doubled, "key", "left").withColumn("reason", F.coalesce("reason", "_dup"))
    _store(checked.where(F.col("reason").isNull()), zone)
    return checked.where(F.col("reason").isNotNull()).select("key", "reason")


def _store(objects: DataFrame, zone: str) -> None:
    register(objects.sparkSession)
    objects.select("key", "content").write.format(FORMAT).mode("append").save(zone)


def list_objects(spark: SparkSession, zone: str, prefix: str = "", content: bool = False,
                 every_name: bool = True) -> DataFrame:
    """Every object of ``zone`` whose key starts with ``prefix``: key, size, modified
    (and content when asked). Lists all pages; a missing zone lists nothing.

    The zone is listed when this is called, into a table in the shared checkpoint folder.
    Content is then read by tasks that each take an even share of the listed keys, however
    the keys are spread over folders. With ``every_name=False`` Spark's built-in
    ``binaryFile`` source does the work on the JVM, which is faster for ordinary corpora
    but skips empty objects and names starting with ``_`` or ``.``.
    """
    if not every_name:
        return _list_binary_files(spark, zone, prefix, content)
    found = spark.range(1).select(
        F.lit("").alias("key"), F.lit(None).cast("bigint").alias("size"),
        F.lit(None).cast("timestamp").alias("modified"), F.lit(True).alias("is_folder"))
    for level in range(_LEVELS):
        found = (found.mapInArrow(_expand(zone, prefix, level == _LEVELS - 1), _LISTED)
                 .repartition(write_tasks(spark), "key"))
    listing = land(found.drop("is_folder"), "listing")
    return _with_content(listing.withColumn("source", F.col("key")), zone) if content else listing


def _with_content(listed: DataFrame, zone: str) -> DataFrame:
    """Listed objects (``key, source, size, modified``) with the bytes stored at ``source``."""
    total = listed.agg(F.sum("size")).first()[0] or 0
    tasks = max(write_tasks(listed.sparkSession), -(-int(total) // _TASK_BYTES))
    return (listed.select("key", "source", "size", "modified").repartition(tasks, "source")
            .mapInArrow(_fetch(zone), LISTING))


def _list_binary_files(spark: SparkSession, zone: str, prefix: str, content: bool) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(zone)
    base = files.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(zone)
    root = str(base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(base))
    key = F.expr(f"substring(path, {len(root.rstrip('/')) + 2})")
    out = files.select(key.alias("key"), (F.col("content") if content else F.lit(None).cast("binary")).alias("content"),
                       F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
    out = out.where(F.col("key").startswith(prefix))
    return out if content else out.drop("content")


def read_objects(spark: SparkSession, zone: str, keys: DataFrame | None = None,
                 as_text: bool = False) -> DataFrame:
    """Objects with their content; with ``keys`` (a ``key`` column), those keys only, and
    ``found`` false for keys with no object. Only the requested objects are looked up and read."""
    if keys is None:
        objs = list_objects(spark, zone, content=True)
    else:
        wanted = keys.select("key").repartition(write_tasks(spark), "key").distinct()
        storable = key_problem(F.col("key")).isNull()
        present = wanted.where(storable).mapInArrow(_look_up(zone), "key string, size bigint, modified timestamp")
        known = land(present.unionByName(wanted.where(~storable), allowMissingColumns=True), "requested")
        objs = _with_content(known.withColumn("source", F.col("key")), zone)
    if as_text:
        objs = objs.withColumn("content", F.make_valid_utf8(F.col("content").cast("string")))
    return objs if keys is None else objs.withColumn("found", F.col("size").isNotNull())


def write_text_objects(df: DataFrame, zones: dict[str, str], processed: bool = False) -> DataFrame:
    """Store each row's ``text`` as UTF-8 under its ``key`` in the raw zone, or the
    processed zone when ``processed``; returns rejected rows with a reason."""
    zone = zones["processed" if processed else "raw"]
    no_text = F.when(F.col("text").isNull(), "missing_text")
    return _write_checked(df.select("key", F.encode("text", "UTF-8").alias("content"),
                                    F.coalesce(no_text, key_problem(F.col("key"))).alias("reason")), zone)


def ingest_files(spark: SparkSession, src: str, zone: str, key: F.Column | None = None) -> DataFrame:
    """Load every file under ``src`` into ``zone`` unchanged, keyed by its base name or
    by ``key``, an expression over ``source`` (the file's path under ``src``).

    Files whose keys collide, or cannot be stored, are all left out; returns them with
    their source paths. Keys are checked on the listing, so only files to load are read.
    """
    name = F.element_at(F.split("source", "/"), -1) if key is None else key
    files = list_objects(spark, src).withColumnRenamed("key", "source").withColumn("key", name)
    clashing = land(files.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                    .select("key", F.lit("duplicate_name").alias("_clash")), "clashing-names")
    checked = (files.join(clashing, "key", "left")
               .withColumn("reason", F.coalesce("_clash", key_problem(F.col("key")))))
    _store(_with_content(checked.where(F.col("reason").isNull()), src), zone)
    return checked.where(F.col("reason").isNotNull()).select(F.col("key").alias("name"), "source", "reason")
