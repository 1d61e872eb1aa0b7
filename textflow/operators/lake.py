"""Reports and rewrites over the processed JSON lake.

Input rows have the lake-record shape: ``data`` (the envelope as JSON), the folder values
``language`` and ``batch``, and the ``file_name`` holding the line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textflow.functions.records import parse_lake_data
from textflow.functions.text import nfc, words
from textflow.session import cut, land, path_exists, put_file

# The languages whose texts are profiled by default (the default route set).
DEFAULT_LANGUAGES = ("fr", "en", "ar")

# Text split into words by one task; counting them takes many times as much memory.
_WORDS_TASK_BYTES = 16 << 20


def read_lake_envelopes(lake: DataFrame) -> DataFrame:
    """Parse each lake line back into an envelope, keeping its folder values and file."""
    e = parse_lake_data(F.col("data"))
    return lake.select(
        F.col("language").alias("folder_language"), "batch", "file_name",
        e["text"].alias("text"), e["language"].alias("language"),
        e["metadata"].alias("metadata"), e["timestamp"].alias("timestamp"))


def lake_language_summary(envelopes: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Per language: texts that reached the lake, their code points, distinct sources.

    Every lake row counts, replays too. Only envelope languages in ``languages``
    (exact match) are reported.
    """
    return (envelopes.where(F.col("language").isin(list(languages)))
            .groupBy("language")
            .agg(F.count(F.lit(1)).alias("n_texts"),
                 F.coalesce(F.sum(F.char_length("text")), F.lit(0)).cast("bigint").alias("n_chars"),
                 F.count_distinct(F.col("metadata")["source"]).alias("n_sources")))


def lake_dedup_report(lake: DataFrame) -> DataFrame:
    """One row per distinct ``data`` string: copies, batches and first and last batch."""
    inner_language = F.get_json_object("data", "$.language")
    return (lake.groupBy("data")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.count_distinct("batch").alias("n_batches"),
                 F.min("batch").alias("first_batch"),
                 F.max("batch").alias("last_batch"))
            .select("data", inner_language.alias("language"), "n_copies", "n_batches",
                    "first_batch", "last_batch"))


def write_deduplicated_lake(report: DataFrame, out_root: str) -> None:
    """Write one copy of each distinct record as a lake under ``out_root``: in the folder
    of its envelope language (null and empty in the default folder) and its first batch."""
    from textflow.sources.lake import write_fresh_lake
    target = F.when(F.col("language") != "", F.col("language"))
    write_fresh_lake(report.select("data", target.alias("language"), F.col("first_batch").alias("batch")),
                     out_root)


def lake_ingest_throughput(lake: DataFrame) -> DataFrame:
    """Per hour of batch time (the batch label read as a UTC time): batch labels, records,
    UTF-8 bytes of ``data``, and the largest batch's records, to compare micro-batch sizes
    with what one trigger interval must absorb."""
    at = F.try_to_timestamp(F.col("batch"), F.lit("yyyyMMdd-HHmmss"))
    per_batch = (lake.groupBy("batch")
                 .agg(F.count(F.lit(1)).alias("_rows"),
                      F.coalesce(F.sum(F.octet_length("data")), F.lit(0)).alias("_bytes"))
                 .withColumn("hour", F.date_trunc("hour", at)))
    return (per_batch.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("n_batches"), F.sum("_rows").cast("bigint").alias("n_records"),
                 F.sum("_bytes").cast("bigint").alias("data_bytes"),
                 F.max("_rows").cast("bigint").alias("max_batch_records")))


def lake_partition_inventory(lake: DataFrame) -> DataFrame:
    """Files, rows and UTF-8 bytes of ``data`` per (language, batch) folder."""
    return (lake.groupBy("language", "batch")
            .agg(F.count_distinct("file_name").alias("n_files"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum(F.octet_length("data")), F.lit(0)).cast("bigint")
                 .alias("data_bytes")))


def token_counts(texts: DataFrame, group: str) -> DataFrame:
    """Occurrences of each word per ``group``, texts put in NFC and lower-cased."""
    tokens = F.explode(words(F.lower(nfc(F.col("text")))))
    return (texts.where(F.col("text").isNotNull())
            .select(group, tokens.alias("token"))
            .groupBy(group, "token").agg(F.count(F.lit(1)).alias("n")))


def top_tokens(counts: DataFrame, group: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens per group; ties go to the smaller token.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle, so each
    partition sends at most ``k`` candidates per group.
    """
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("token").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int").alias("rank"), "token", "n"))


def token_frequencies_by_language(envelopes: DataFrame,
                                  languages: Sequence[str] = DEFAULT_LANGUAGES,
                                  k: int = 20) -> DataFrame:
    """Top ``k`` words per envelope language, case and Unicode form ignored."""
    texts = envelopes.where(F.col("language").isin(list(languages)))
    return top_tokens(token_counts(texts, "language"), "language", k)


def _words_by_text(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each word in each of some distinct texts, which are in NFC.

    Texts are dealt to tasks before they are split, and their words are counted there: a
    text is much smaller than a row for each of its words. A task gets about
    ``_WORDS_TASK_BYTES`` of text, however much there is.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(4 * texts.sparkSession.sparkContext.defaultParallelism, -(-int(total) // _WORDS_TASK_BYTES))
    tokens = texts.repartition(tasks, "language", "text_sha256").select(
        "language", "text_sha256", F.explode(words(F.lower("text"))).alias("token"))
    return tokens.groupBy("language", "text_sha256", "token").agg(F.count("*").alias("n"))


def text_keywords(envelopes: DataFrame, languages: Sequence[str] = DEFAULT_LANGUAGES, k: int = 5) -> DataFrame:
    """The ``k`` words that set each distinct text apart from the others of its language.

    A word scores its occurrences times the log of (texts of the language / texts with the
    word); ties go to the smaller word. Words of over one in a thousand texts are joined
    from a short table that every task holds: texts with w distinct words on average can
    have at most 1,000 w such words, however many texts there are. No other word meets more
    than a thousandth of the texts in one task.
    """
    texts = envelopes.where(F.col("language").isin(list(languages)) & F.col("text").isNotNull()).select(
        "language", "text", F.sha2("text", 256).alias("text_sha256")).dropDuplicates(["language", "text_sha256"])
    texts = land(texts.withColumn("text", nfc(F.col("text"))), "distinct-texts")
    counts = cut(_words_by_text(texts))
    n_texts = texts.groupBy("language").agg(F.count("*").alias("n_texts"))  # one row per language
    spread = cut(counts.groupBy("language", "token").agg(F.count("*").alias("d")).join(F.broadcast(n_texts), "language"))
    is_common = F.col("d") * 1000 > F.col("n_texts")
    common = F.broadcast(spread.where(is_common))
    key = ["language", "token"]
    counted = counts.join(common, key).unionByName(
        counts.join(common.select(*key), key, "left_anti").join(spread.where(~is_common), key))
    scored = counted.withColumn("score", F.round(F.col("n") * F.log(F.col("n_texts") / F.col("d")), 6))
    best = Window.partitionBy("language", "text_sha256").orderBy(F.desc("score"), "token")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "language", "text_sha256", "rank", "token", "n", "score")


def batch_collisions(appends: DataFrame) -> DataFrame:
    """Batch labels that several micro-batches (``write_id``) used, with what each wrote."""
    writes = appends.groupBy("batch", "write_id").agg(
        F.count_distinct(F.struct("language", "file_name")).alias("n_files"), F.count("*").alias("n_rows"))
    label = Window.partitionBy("batch")
    return writes.withColumn("n_writes", F.count("*").over(label)).where("n_writes > 1").select(
        "batch", "write_id", "n_writes", "n_files", "n_rows")


def misfiled_flags(lake: DataFrame) -> DataFrame:
    """Lake rows with the folder they belong in (``target_language``) and ``moved``.

    A record belongs in the folder of its own envelope language; null and empty
    languages belong in the null folder.
    """
    inner = F.get_json_object("data", "$.language")
    target = F.when(inner != "", inner)
    moved = ~F.col("language").eqNullSafe(target)
    return lake.withColumn("target_language", target).withColumn("moved", moved)


# Reference SQL (DuckDB) for the reports above, over views named after the input tables.

LAKE_LANGUAGE_SUMMARY_SQL = """
SELECT json_extract_string(data, '$.language') AS language,
       count(*) AS n_texts,
       CAST(coalesce(sum(length(json_extract_string(data, '$.text'))), 0) AS BIGINT) AS n_chars,
       count(DISTINCT json_extract_string(data, '$.metadata.source')) AS n_sources
FROM lake_records
WHERE json_extract_string(data, '$.language') IN
      (SELECT language FROM topic_routes WHERE subscribed AND language IS NOT NULL)
GROUP BY 1
"""

LAKE_DEDUP_REPORT_SQL = """
SELECT data, json_extract_string(data, '$.language') AS language, count(*) AS n_copies,
       count(DISTINCT batch) AS n_batches, min(batch) AS first_batch, max(batch) AS last_batch
FROM lake_records GROUP BY data
"""

LAKE_PARTITION_INVENTORY_SQL = """
SELECT language, batch, count(DISTINCT file_name) AS n_files, count(*) AS n_rows,
       CAST(coalesce(sum(strlen(data)), 0) AS BIGINT) AS data_bytes
FROM lake_records GROUP BY ALL
"""

TOKEN_FREQUENCIES_SQL = """
WITH t AS (SELECT json_extract_string(data, '$.language') AS language,
                  unnest(regexp_extract_all(lower(nfc_normalize(json_extract_string(data, '$.text'))),
                                            '[\\pL\\pM\\pN]+')) AS token
           FROM lake_records
           WHERE json_extract_string(data, '$.language') IN ('fr', 'en', 'ar')
             AND json_extract_string(data, '$.text') IS NOT NULL),
c AS (SELECT language, token, count(*) AS n FROM t GROUP BY ALL)
SELECT language, CAST(row_number() OVER (PARTITION BY language ORDER BY n DESC, token) AS INTEGER)
         AS rank, token, n
FROM c QUALIFY rank <= 20
"""

TEXT_KEYWORDS_SQL = """
WITH t AS (SELECT DISTINCT json_extract_string(data, '$.language') AS language,
                  json_extract_string(data, '$.text') AS text
           FROM lake_records
           WHERE json_extract_string(data, '$.language') IN ('fr', 'en', 'ar')
             AND json_extract_string(data, '$.text') IS NOT NULL),
w AS (SELECT language, text, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\\pL\\pM\\pN]+')) AS token FROM t),
c AS (SELECT language, text, token, count(*) AS n FROM w GROUP BY ALL),
d AS (SELECT language, token, count(*) AS d FROM c GROUP BY ALL),
s AS (SELECT language, sha256(text) AS text_sha256, token, n,
             round(n * ln((SELECT count(*) FROM t WHERE t.language = c.language) / d), 6) AS score
      FROM c JOIN d USING (language, token))
SELECT language, text_sha256,
       CAST(row_number() OVER (PARTITION BY language, text_sha256 ORDER BY score DESC, token) AS INTEGER) AS rank,
       token, n, score
FROM s QUALIFY rank <= 5
"""

BATCH_COLLISIONS_SQL = """
SELECT batch, write_id, count(*) OVER (PARTITION BY batch) AS n_writes, n_files, n_rows
FROM (SELECT batch, write_id, count(DISTINCT (coalesce('=' || language, ''), file_name)) AS n_files, count(*) AS n_rows
      FROM lake_appends GROUP BY ALL)
QUALIFY n_writes > 1
"""


def compact_lake(lake: DataFrame, out_root: str) -> None:
    """Rewrite lake rows under ``out_root`` with few large files per (language, batch).

    A folder under 128 MB becomes one file; a larger folder is split into files of about
    that size by many tasks. Rows are copied unchanged; readers switch to the new root in
    one step, so they see the old files or the new ones, never both.
    """
    from textflow.sources.lake import write_fresh_lake
    write_fresh_lake(lake, out_root)


def repair_misfiled(lake: DataFrame, out_root: str) -> DataFrame:
    """Put every record under its own envelope language, rewriting only folders with misfiled ones.

    The lines of those folders are written under ``out_root``, a new folder, each where it
    belongs; all other files stay as they are. Returns ``read_repaired`` of the result.
    """
    from textflow.sources.lake import write_fresh_lake
    spark = lake.sparkSession
    marked = misfiled_flags(lake)
    marked.where("moved").select("language", "batch").distinct().write.parquet(f"{out_root}/replaced")
    affected = _in_folders(marked, spark.read.parquet(f"{out_root}/replaced"), "left_semi")
    write_fresh_lake(affected.select(F.col("target_language").alias("language"), "batch", "data",
                                     F.when(F.col("moved"), True).alias("moved")), f"{out_root}/lake", marks=("moved",))
    put_file(spark, f"{out_root}/done", b"")
    return read_repaired(lake, out_root)


def read_repaired(lake: DataFrame, out_root: str) -> DataFrame:
    """``language``, ``batch``, ``data`` and ``moved`` of a lake and its repair in ``out_root``.

    Until the repair is complete this is the lake as it was; from then on its rewritten
    folders come from the repair. One file makes the change, so no record is seen twice or
    missed. A repair that died is never read, and the next one takes another folder.
    """
    from textflow.sources.lake import REPAIRED_FILE, read_lines
    spark, columns = lake.sparkSession, ["language", "batch", "data"]
    if not path_exists(spark, f"{out_root}/done"):
        return lake.select(*columns, F.lit(False).alias("moved"))
    same = _in_folders(lake, spark.read.parquet(f"{out_root}/replaced"), "left_anti")
    rewritten = read_lines(spark, f"{out_root}/lake", REPAIRED_FILE)
    return same.select(*columns, F.lit(False).alias("moved")).unionByName(
        rewritten.select(*columns, F.coalesce("moved", F.lit(False)).alias("moved")))


def _in_folders(lake: DataFrame, folders: DataFrame, how: str) -> DataFrame:
    """Lake rows in (``left_semi``) or outside (``left_anti``) the given folders, null ones included."""
    f = folders.select(F.col("language").alias("_l"), F.col("batch").alias("_b"))
    return lake.join(f, lake["language"].eqNullSafe(f["_l"]) & lake["batch"].eqNullSafe(f["_b"]), how)


LAKE_INGEST_THROUGHPUT_SQL = """
WITH b AS (SELECT batch, count(*) AS r, coalesce(sum(strlen(data)), 0) AS nb
           FROM lake_records GROUP BY batch)
SELECT date_trunc('hour', try_strptime(batch, '%Y%m%d-%H%M%S')) AS hour, count(*) AS n_batches,
       CAST(sum(r) AS BIGINT) AS n_records, CAST(sum(nb) AS BIGINT) AS data_bytes,
       CAST(max(r) AS BIGINT) AS max_batch_records
FROM b GROUP BY 1
"""
