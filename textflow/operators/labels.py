"""Settling category labels from several, possibly disagreeing, annotators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def clean_label(label: Column | str = "category") -> Column:
    """A label trimmed of white space and lower-cased; null stays null."""
    label = F.col(label) if isinstance(label, str) else label
    return F.lower(F.regexp_replace(label, _EDGE_SPACE, ""))


def label_consensus(labels: DataFrame) -> DataFrame:
    """One row per distinct text: labels given, the most given label and its share.

    A tie for most given, or no label at all, leaves the consensus null. Per text only
    the distinct labels and their counts are gathered, a handful of categories.
    """
    from textflow.session import cut
    texts = cut(labels.where(F.col("text").isNotNull()).select("text", clean_label().alias("_l")))
    counts = (texts.where(F.col("_l").isNotNull()).groupBy("text", "_l")
              .agg(F.count(F.lit(1)).alias("_c")))
    ranked = (counts.groupBy("text")
              .agg(F.sum("_c").alias("n_labels"),
                   F.sort_array(F.collect_list(F.struct("_c", "_l")), asc=False).alias("_top")))
    first, second = F.col("_top")[0], F.try_element_at(F.col("_top"), F.lit(2))
    unique_top = second.isNull() | (second["_c"] < first["_c"])
    consensus = ranked.select(
        "text", F.col("n_labels").cast("bigint").alias("n_labels"),
        F.when(unique_top, first["_l"]).alias("consensus"),
        F.when(unique_top, first["_c"] / F.col("n_labels")).alias("agreement"))
    every_text = texts.select("text").distinct()
    return (every_text.join(consensus, "text", "left")
            .select("text", F.coalesce("n_labels", F.lit(0)).cast("bigint").alias("n_labels"),
                    "consensus", "agreement"))


def annotator_agreement(labels: DataFrame) -> DataFrame:
    """How often each annotator agrees with the consensus on texts labelled twice or more."""
    from textflow.session import cut
    narrow = cut(labels.select("text", "annotator", "category"))
    consensus = label_consensus(narrow)
    shared = consensus.where((F.col("n_labels") >= 2) & F.col("consensus").isNotNull())
    rows = (narrow.withColumn("_l", clean_label())
            .join(shared.select("text", "consensus"), "text", "left"))
    in_shared = F.col("consensus").isNotNull() & F.col("_l").isNotNull()
    out = (rows.groupBy("annotator")
           .agg(F.count("_l").alias("n_labels"),
                F.count_if(in_shared).alias("n_shared"),
                F.count_if(in_shared & (F.col("_l") == F.col("consensus"))).alias("n_agree")))
    return out.withColumn("agree_rate",
                          F.when(F.col("n_shared") > 0, F.col("n_agree") / F.col("n_shared")))


# Reference SQL (DuckDB) for the reports above, over a view of the labels table.

LABEL_CONSENSUS_SQL = """
WITH t AS (SELECT text, annotator, lower(trim(category)) AS l FROM text_labels
           WHERE text IS NOT NULL),
c AS (SELECT text, l, count(*) AS c FROM t WHERE l IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY text ORDER BY c DESC) AS rk,
             sum(c) OVER (PARTITION BY text) AS n
      FROM c),
b AS (SELECT text, any_value(n) AS n,
             CASE WHEN count(*) FILTER (WHERE rk = 1) = 1 THEN max(l) FILTER (WHERE rk = 1) END
               AS consensus,
             max(c) AS top
      FROM r GROUP BY text),
consensus AS (
  SELECT d.text, CAST(coalesce(b.n, 0) AS BIGINT) AS n_labels, b.consensus,
         CASE WHEN b.consensus IS NOT NULL THEN b.top / b.n END AS agreement
  FROM (SELECT DISTINCT text FROM t) d LEFT JOIN b USING (text))
"""

LABEL_CONSENSUS_RESULT_SQL = LABEL_CONSENSUS_SQL + "SELECT * FROM consensus"

ANNOTATOR_AGREEMENT_SQL = LABEL_CONSENSUS_SQL + """
SELECT a.annotator, count(a.l) AS n_labels,
       count(*) FILTER (WHERE s.consensus IS NOT NULL AND a.l IS NOT NULL) AS n_shared,
       count(*) FILTER (WHERE s.consensus IS NOT NULL AND a.l = s.consensus) AS n_agree,
       CASE WHEN count(*) FILTER (WHERE s.consensus IS NOT NULL AND a.l IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE s.consensus IS NOT NULL AND a.l = s.consensus)
                 / count(*) FILTER (WHERE s.consensus IS NOT NULL AND a.l IS NOT NULL) END AS agree_rate
FROM (SELECT text, annotator, lower(trim(category)) AS l FROM text_labels) a
LEFT JOIN (SELECT * FROM consensus WHERE n_labels >= 2 AND consensus IS NOT NULL) s
  ON a.text = s.text
GROUP BY a.annotator
"""
