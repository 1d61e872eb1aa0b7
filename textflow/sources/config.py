"""Small configuration tables: topic routes and model versions.

These tables describe the deployment (a handful of topics and model versions), not the
data, so jobs read them into driver-side lookups. The read is size-checked: a table far
larger than any real configuration is refused rather than pulled to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from textflow.session import read_table, table_path

MAX_CONFIG_ROWS = 10_000


# Configuration rows already read, keyed by table path, its modification time and columns:
# jobs of one process read a configuration table once, and again only after it changes.
_CACHE: dict = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hpath).getModificationTime())


def _rows(spark: SparkSession, root: str, name: str, cols: list[str]):
    path = table_path(root, name)
    key = (path, _modified(spark, path), tuple(cols))
    if key not in _CACHE:
        rows = read_table(spark, root, name).select(*cols).limit(MAX_CONFIG_ROWS + 1).collect()
        if len(rows) > MAX_CONFIG_ROWS:
            raise ValueError(f"{name} has more than {MAX_CONFIG_ROWS} rows; not a configuration table")
        _CACHE[key] = rows
    return _CACHE[key]


@dataclass(frozen=True)
class Routes:
    """Topic routes: which topic carries which language, and which topics are consumed."""

    topic_language: dict[str, str | None]
    subscribed: frozenset[str]

    @property
    def languages(self) -> list[str]:
        """Languages a producer may publish: those of subscribed routes."""
        return sorted({self.topic_language[t] for t in self.subscribed
                       if self.topic_language[t] is not None})

    @property
    def subscribed_topics(self) -> list[str]:
        return sorted(self.subscribed)

    def topic_folders(self) -> dict[str, str]:
        """Subscribed topic to the language folder its raw records go to; ``und`` without a language."""
        return {t: self.topic_language[t] or "und" for t in self.subscribed_topics}

    def language_topics(self) -> dict[str, str]:
        """Language to topic, for subscribed routes."""
        return {self.topic_language[t]: t for t in self.subscribed_topics
                if self.topic_language[t] is not None}


def load_routes(spark: SparkSession, root: str) -> Routes:
    """The topic routes of a folder of tables."""
    rows = _rows(spark, root, "topic_routes", ["topic", "language", "subscribed"])
    return Routes(topic_language={r.topic: r.language for r in rows},
                  subscribed=frozenset(r.topic for r in rows if r.subscribed))


def load_version_labels(spark: SparkSession, root: str,
                        model_name: str | None = None) -> dict[str, int]:
    """Version label to version number (e.g. production -> 2), exact label match."""
    rows = _rows(spark, root, "model_versions", ["version", "model_name", "label"])
    return {r.label: r.version for r in rows
            if r.label is not None and (model_name is None or r.model_name == model_name)}
