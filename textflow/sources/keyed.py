"""A table of current objects, kept by key and updated in batches of new versions.

Keys are spread over buckets by hash. A merge writes only the buckets it changes, each into
a new folder, and then puts a list of the folders in place that now make up the table:

    data/merge=<name>/slot=<bucket>/...   objects of one bucket, never changed once written
    versions/<number>                     the number of buckets, and the merge that wrote each

Readers take the newest list, so they see a merge whole or not at all. A merge that dies
leaves folders that no list names. A table has one merging job at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.session import discard, land, list_names, note_made, put_file

KEY = ["bucket", "key"]
COLUMNS = [*KEY, "version_id", "last_modified", "size", "content"]
ROW = ("bucket string, key string, version_id string, last_modified timestamp, size bigint, content binary, "
       "is_delete_marker boolean, slot int")
# Content that a bucket holds at most on average; a table that outgrows it is spread over
# twice as many buckets or more, so small merges stay small however large the table is.
BUCKET_BYTES = 4 << 30
LEAST_BUCKETS = 16


def _listing(spark: SparkSession, table: str) -> tuple[int, int, dict[str, str]]:
    """The newest list: its number, the table's number of buckets, and who wrote each."""
    number = max((int(n) for n in list_names(spark, f"{table}/versions") if n.isdigit()), default=0)
    if not number:
        return 0, 0, {}
    return number, *json.loads(spark.read.text(f"{table}/versions/{number}").first()[0])


def _rows(spark: SparkSession, table: str, written: dict[str, str]) -> DataFrame:
    if not written:
        return spark.createDataFrame([], ROW)
    paths = [f"{table}/data/merge={name}/slot={slot}" for slot, name in written.items()]
    return spark.read.schema(ROW).option("basePath", f"{table}/data").parquet(*paths).select(
        *COLUMNS, "is_delete_marker")


def read_objects_table(spark: SparkSession, table: str) -> DataFrame:
    """The objects that exist, one row per (bucket, key); none where nothing was merged yet."""
    return _rows(spark, table, _listing(spark, table)[2]).where(~F.col("is_delete_marker")).select(*COLUMNS)


def merge_object_versions(table: str, batch: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> list[int]:
    """Merge a batch of object versions into ``table``; returns the buckets written.

    Per (bucket, key) the version with the latest ``last_modified`` wins (ties: greatest
    ``version_id``). A winning delete marker removes the object, and the table remembers it,
    so a batch that comes again, or later than a newer one, brings nothing back and writes
    nothing. ``version_id`` tells the versions of a key apart.

    Winners are found without content. Versions of one key are combined before the shuffle,
    and content is fetched by version, so a key with very many versions fills no single task.
    """
    spark = batch.sparkSession
    number, known, written = _listing(spark, table)
    stored = _rows(spark, table, written)
    newest = batch.groupBy(*KEY).agg(F.max(F.struct("last_modified", "version_id")).alias("new"), F.max("size").alias("size"))
    old = stored.select(*KEY, F.struct("last_modified", "version_id").alias("old"))
    won = land(newest.join(old, KEY, "left").where("old is null or new > old").select(
        *KEY, F.col("new.version_id").alias("version_id"), "size"), "merge-winners")
    if won.isEmpty():
        return []

    total = won.select("size").union(stored.select("size")).agg(F.sum("size")).first()[0] or 0
    buckets = max(known, LEAST_BUCKETS)
    while total > buckets * bucket_bytes:
        buckets *= 2
    slot = F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int").alias("slot")
    keys = won.select(*KEY)
    if buckets > known:  # every object moves to its new bucket
        keys, written = keys.union(stored.select(*KEY)), {}
    changed = sorted(r["slot"] for r in keys.select(slot).distinct().collect())  # at most one row per bucket
    if written:
        stored = _rows(spark, table, {s: written[s] for s in map(str, changed) if s in written})

    fresh = batch.join(won.drop("size").hint("shuffle_hash"), [*KEY, "version_id"])
    staying = stored.join(won.select(*KEY).hint("shuffle_hash"), KEY, "left_anti")
    columns = [*COLUMNS, "is_delete_marker", slot]
    name = uuid.uuid4().hex
    for s in changed:
        note_made(f"{table}/data/merge={name}/slot={s}")
    # Rebalancing gives a bucket one file, and several where it is large.
    staying.select(*columns).unionByName(fresh.select(*columns)).hint("rebalance", "slot").write.partitionBy(
        "slot").parquet(f"{table}/data/merge={name}")
    written = {**written, **{str(s): name for s in changed}}
    put_file(spark, f"{table}/versions/{number + 1}", json.dumps([buckets, written]).encode())
    return changed


def remove_replaced_objects(spark: SparkSession, table: str) -> list[str]:
    """Delete the bucket folders that readers no longer find, as far as this process wrote them.

    Returns the folders of others, which whoever wrote them has to delete. Not for use while
    a merge runs or a reader is busy with an older list.
    """
    written, left = _listing(spark, table)[2], []
    for merge in list_names(spark, f"{table}/data"):
        for slot in list_names(spark, f"{table}/data/{merge}"):
            folder = f"{table}/data/{merge}/{slot}"
            current = f"merge={written.get(slot.removeprefix('slot='))}" == merge
            if slot.startswith("slot=") and not current and not discard(spark, folder):
                left.append(folder)
    return left
