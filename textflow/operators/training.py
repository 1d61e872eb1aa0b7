"""Training text classifiers with Spark ML and serving them as labelled versions.

Two models are learnt from annotated texts:

- a topic classifier (category of a text) on hashed word counts, with multinomial naive
  Bayes, and a second version with IDF weights and multinomial logistic regression;
- a language identifier on hashed word counts, with multinomial naive Bayes.

Training, evaluation and scoring are Spark ML pipelines: features are built by JVM
transformers and scoring is a ``transform`` that runs batch by batch on the executors.
A trained model is saved as a new version next to a small JSON card with its held-out
quality.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textflow.functions.text import WORD_PATTERN
from textflow.operators.inference import resolve_version

NUM_FEATURES = 1 << 18


def held_out(sample_id: Column | str = "sample_id", every: int = 5) -> Column:
    """Rows set aside for evaluation: sample ids divisible by ``every``."""
    c = F.col(sample_id) if isinstance(sample_id, str) else sample_id
    return (c % every) == 0


def _word_features() -> list:
    return [RegexTokenizer(inputCol="text", outputCol="_words", pattern=WORD_PATTERN, gaps=False,
                           toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="_tf", outputCol="features", minDocFreq=1)]


def topic_stages() -> list:
    """Word features and a multinomial logistic regression over indexed labels ``_y``."""
    lr = LogisticRegression(featuresCol="features", labelCol="_y", predictionCol="_p",
                            probabilityCol="probability", rawPredictionCol="_raw",
                            maxIter=30, regParam=0.01, family="multinomial")
    return _word_features() + [lr]


def word_bayes_stages() -> list:
    """Raw word counts and multinomial naive Bayes over indexed labels ``_y``."""
    nb = NaiveBayes(featuresCol="_tf", labelCol="_y", predictionCol="_p", probabilityCol="probability",
                    rawPredictionCol="_raw", smoothing=1.0)
    return _word_features()[:2] + [nb]


def language_stages() -> list:
    """Word counts and multinomial naive Bayes: each language has its own function words
    and script, so whole-text word counts separate them."""
    return word_bayes_stages()


def fit(stages: list, train: DataFrame, label: str = "label") -> PipelineModel:
    """Fit ``stages`` on ``train``; the model ends by naming its predicted class ``_name``."""
    indexer = StringIndexer(inputCol=label, outputCol="_y", handleInvalid="skip").fit(train)
    to_name = IndexToString(inputCol="_p", outputCol="_name", labels=list(indexer.labels))
    return Pipeline(stages=stages + [to_name]).fit(indexer.transform(train))


def labels_of(model: PipelineModel) -> list[str]:
    """Class names in the order of the model's probability vector."""
    return list(model.stages[-1].getLabels())


def predict(model: PipelineModel, df: DataFrame, output: str = "predicted") -> DataFrame:
    """Add the predicted class name (column ``output``) and the class ``probability``."""
    scored = model.transform(df).withColumnRenamed("_name", output)
    return scored.drop("_words", "_tf", "features", "_raw", "_p", "_grams")


def evaluate(predicted: DataFrame, label: str = "label", output: str = "predicted") -> dict:
    """Held-out accuracy, macro recall and the majority-class baseline."""
    per = (predicted.groupBy(label)
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(output) == F.col(label)).alias("hit"))
           .collect())
    n = sum(r.n for r in per)
    hits = sum(r.hit for r in per)
    recalls = [r.hit / r.n for r in per if r.n]
    return {"n": n, "accuracy": hits / n if n else None,
            "macro_recall": sum(recalls) / len(recalls) if recalls else None,
            "majority_share": max((r.n for r in per), default=0) / n if n else None,
            "classes": len(per)}


def save_version(model: PipelineModel, root: str, name: str, version: int, card: dict) -> str:
    """Save ``model`` as version ``version`` of ``name`` under ``root``, with a JSON card
    holding its classes and held-out quality next to it."""
    path = f"{root}/{name}/{version}"
    model.write().save(f"{path}/model")
    card = {"model_name": name, "version": version, "classes": labels_of(model), **card}
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(card),)], "card string").coalesce(1) \
        .write.mode("errorifexists").text(f"{path}/card")
    return path


def read_card(spark: SparkSession, root: str, name: str, version: int) -> dict:
    """The JSON card saved with a model version (classes and held-out quality)."""
    return json.loads(spark.read.text(f"{root}/{name}/{version}/card").first()[0])


def load_version(root: str, name: str, version: int) -> PipelineModel:
    """A saved model version, ready to ``predict``."""
    return PipelineModel.load(f"{root}/{name}/{version}/model")


def serve(df: DataFrame, root: str, name: str, labels: Mapping[str, int], label: str | None = None,
          output: str = "prediction") -> DataFrame:
    """Add the answer of the saved version that ``label`` stands for, ``production`` by default.

    An unknown label fails at once. Null texts get null, empty and blank ones an answer.
    """
    model = load_version(root, name, resolve_version(labels, label))
    columns = df.columns
    whole = df.withColumn("_text", F.col("text")).withColumn("text", F.coalesce("text", F.lit("")))
    scored = predict(model, whole, output="_answer")
    return scored.select(*(F.col("_text").alias(c) if c == "text" else c for c in columns),
                         F.when(F.col("_text").isNotNull(), F.col("_answer")).alias(output))
