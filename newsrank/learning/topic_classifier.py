"""Classify articles by topic with a model trained on analyst labels."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.learning.features import NUM_WORD_FEATURES, with_words
from newsrank.sources.scratch import materialize
from newsrank.sources.warehouse import Warehouse

MODEL_NAME = "topic_classifier"


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a classifier on articles with a `hand_label`, or return None if there are none.

    Uses complement naive Bayes (Rennie et al., 2003) on hashed binary word features. It trains in
    a single pass and is robust to small training sets and class imbalance.
    """
    examples = materialize(with_words(examples).select("words", "hand_label"))
    labels = sorted(examples.agg(F.collect_set("hand_label")).first()[0])
    if not labels:
        return None
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            binary=True,
            numFeatures=NUM_WORD_FEATURES,
        ),
        NaiveBayes(modelType="complement", smoothing=0.3),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ]
    label_index = F.array_position(F.lit(labels), F.col("hand_label")) - 1
    return Pipeline(stages=stages).fit(examples.withColumn("label", label_index))


def categorize(model: PipelineModel | None, articles: DataFrame) -> DataFrame:
    """Add the `predicted` category and its `confidence`. Both are null if `model` is None."""
    if model is None:
        null_col = F.lit(None)
        return articles.withColumns(
            {
                "predicted": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return model.transform(with_words(articles)).select(
        *articles.columns, "predicted", confidence
    )


def load(warehouse: Warehouse) -> PipelineModel:
    """Load the saved model to classify new articles without retraining."""
    return PipelineModel.load(warehouse.path("models", MODEL_NAME))


def train_and_categorize(
    warehouse: Warehouse, articles: DataFrame, labels: DataFrame, test_start_date: date
) -> DataFrame:
    """Train on labelled articles before `test_start_date`, save the model and classify all rows."""
    split = (
        F.when(F.col("hand_label").isNull(), "unlabelled")
        .when(F.col("news_date") < test_start_date, "train")
        .otherwise("test")
    )
    labelled = articles.join(labels, "new_id", "left").withColumn("split", split)
    model = train(labelled.filter(F.col("split") == "train"))
    if model is not None:
        model.write().overwrite().save(warehouse.path("models", MODEL_NAME))
    return categorize(model, labelled).select(
        "new_id", "split", "predicted", "confidence"
    )
