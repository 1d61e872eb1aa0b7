"""Stores that a stream appends to while other jobs rewrite what it wrote before.

A store is one address made of parts, folders whose files never change once written:

    data/part=<name>/...    one micro-batch, or the rewritten rows of many
    done/<shard>/<name>     an empty marker for each complete micro-batch
    versions/<number>       which parts stand for all micro-batches up to a given one

Readers take the newest version and the complete micro-batches after it. A rewrite becomes
visible with its version, one file put in place by one rename, so readers find the old
parts or the new ones, whole. The stream needs no stop: its later micro-batches follow the
new version as they followed the old one. A process that dies leaves parts that no reader
looks at.

A store belongs to one stream and its checkpoint, since micro-batches are told apart by
their number, and has one rewriting job at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from textflow.session import discard, land, list_names, note_made, put_file

# Micro-batches whose markers share a folder, so that nobody lists the whole history.
SHARD = 10_000


@dataclass(frozen=True)
class Version:
    """The parts that hold all micro-batches up to ``through``, and the later ones."""

    number: int
    through: int
    rewritten: tuple[str, ...]
    later: dict[int, str]

    @property
    def parts(self) -> list[str]:
        return [*self.rewritten, *self.later.values()]

    @property
    def last(self) -> int:
        return max(self.later, default=self.through)


@dataclass(frozen=True)
class Store:
    """``kind`` is Spark's name of the file format; ``folders`` are the columns kept as folders."""

    address: str
    kind: str
    schema: StructType
    folders: tuple[str, ...]

    def _path(self, part: str) -> str:
        return f"{self.address}/data/part={part}"

    def _complete(self, spark: SparkSession, shard: int) -> dict[int, str]:
        """Complete micro-batches of a shard; the first attempt in name order counts."""
        names = sorted(list_names(spark, f"{self.address}/done/{shard}"), reverse=True)
        return {int(n.split("-")[1]): n for n in names if n.startswith("batch-")}

    def version(self, spark: SparkSession) -> Version:
        """What a reader sees now."""
        number = max((int(n) for n in list_names(spark, f"{self.address}/versions") if n.isdigit()), default=0)
        through, rewritten = -1, []
        if number:
            through, rewritten = json.loads(spark.read.text(f"{self.address}/versions/{number}").first()[0])
        shards = [int(s) for s in list_names(spark, f"{self.address}/done") if int(s) >= (through + 1) // SHARD]
        later = {i: n for s in sorted(shards) for i, n in sorted(self._complete(spark, s).items()) if i > through}
        return Version(number, through, tuple(rewritten), later)

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch exactly once, however often it is run again."""
        spark = batch.sparkSession
        if batch_id in self._complete(spark, batch_id // SHARD):
            return
        name = f"batch-{batch_id}-{uuid.uuid4().hex}"
        note_made(self._path(name))
        batch.select(*self.schema.names).write.format(self.kind).partitionBy(*self.folders).save(self._path(name))
        put_file(spark, f"{self.address}/done/{batch_id // SHARD}/{name}", b"")

    def read(self, spark: SparkSession, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of the store, or of some parts, and ``part``, the part each lies in."""
        schema = StructType([*self.schema.fields, StructField("part", StringType())])
        paths = [self._path(p) for p in (self.version(spark).parts if parts is None else parts)]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.format(self.kind).schema(schema).option("basePath", f"{self.address}/data").load(paths)

    def rewrite(self, spark: SparkSession, parts: Iterable[str] | None = None,
                change: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                write: Callable[[DataFrame, str], None] | None = None) -> None:
        """Put one new part in place of the given ones (by default all), and move readers to it.

        The new part holds what ``change`` makes of their rows. ``write`` writes them to a
        new folder; by default they are written as they come.
        """
        seen = self.version(spark)
        replaced = set(seen.parts if parts is None else parts)
        rows = change(self.read(spark, sorted(replaced))).select(*self.schema.names)
        name = f"whole-{uuid.uuid4().hex}"
        note_made(self._path(name))
        if write is None:
            rows.write.format(self.kind).partitionBy(*self.folders).save(self._path(name))
        else:
            write(rows, self._path(name))
        staying = [p for p in seen.parts if p not in replaced]
        put_file(spark, f"{self.address}/versions/{seen.number + 1}", json.dumps([seen.last, [*staying, name]]).encode())

    def remove_replaced(self, spark: SparkSession) -> list[str]:
        """Delete the parts that readers no longer find, as far as this process wrote them.

        Returns the folders of others, which whoever wrote them has to delete. Micro-batches
        still being written stay. Not for use while a reader is busy with an older version.
        """
        seen = self.version(spark)
        left = []
        for name in list_names(spark, f"{self.address}/data"):
            part = name.removeprefix("part=")
            unfinished = part.startswith("batch-") and int(part.split("-")[1]) > seen.last
            if part not in seen.parts and not unfinished and not discard(spark, self._path(part)):
                left.append(self._path(part))
        return left

    def erase(self, spark: SparkSession, mark: Callable[[DataFrame], DataFrame],
              write: Callable[..., None] | None = None, row_bytes: Column | None = None) -> tuple[int, list[str]]:
        """Take rows out of the store, old copies included.

        ``mark`` adds the column ``erased``, true for rows that go. Only parts that hold
        such rows are rewritten. With ``row_bytes``, the size of a row, ``write`` also gets
        ``sizes``: the folder columns and ``n_bytes`` of the rows that stay, so that it need
        not read them for that. Returns the number of rows erased and
        the folders ``remove_replaced`` left. Doing it again changes nothing.
        """
        stays = F.expr("not coalesce(erased, false)")
        n_bytes = F.lit(None) if row_bytes is None else F.when(stays, row_bytes)
        found = land(mark(self.read(spark)).groupBy("part", *self.folders).agg(
            F.count_if("erased").alias("n_erased"), F.sum(n_bytes.cast("bigint")).alias("n_bytes")), "marked-folders")
        hits = found.where("n_erased > 0").groupBy("part").agg(F.sum("n_erased").alias("n")).collect()  # one row per part
        if hits:
            parts = [r["part"] for r in hits]
            if write and row_bytes is not None:
                write = partial(write, sizes=found.where(F.col("part").isin(parts)).select(*self.folders, "n_bytes"))
            self.rewrite(spark, parts, lambda rows: mark(rows).where(stays), write)
        return sum(r["n"] for r in hits), self.remove_replaced(spark)
