"""Ranking each client's links with a model trained on the account managers' ratings."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.analytics.names import with_folded_text
from newsrank.config import Settings
from newsrank.functions import urls
from newsrank.functions.names import contains_name
from newsrank.operators.classification import with_relevance
from newsrank.operators.counting import MENTION_COLUMNS, count_mentions
from newsrank.operators.ordering import with_row_number
from newsrank.operators.topics import build_lexicon_search, with_article_topic
from newsrank.schemas import LINK_KEY, Inputs
from newsrank.sources.scratch import materialize
from newsrank.sources.warehouse import Warehouse

MODEL_NAME = "link_ranker"

_NUM_LINK_FEATURES = 1 << 16
# L2 regularization shrinks all coefficients towards 0, so a rarely rated site gets a small one.
_PRIOR_PRECISION = 5.0


def build_link_features(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return each valid link's key and categorical features (`traits`), independent of other links.

    Besides the rule-based counts and labels, the features include the site and whether the client's
    trade name occurs, which catches mentions the rules miss because of an unusual legal form.
    """
    search = build_lexicon_search(inputs.lexicon, settings)

    def enrich_articles(articles: DataFrame) -> DataFrame:
        return with_folded_text(with_article_topic(articles, search, settings))

    links = with_relevance(count_mentions(inputs, settings, enrich_articles))
    feature_exprs = {
        "evidence": F.concat_ws(
            " ", "categoria_1", contains_name("folded", "trade_name")
        ),
        "topic": F.col("categoria_2"),
        "host": urls.host("fuente"),
        "extension": urls.extension(urls.host("fuente")),
        **{name: F.least(name, F.lit(2)) for name in MENTION_COLUMNS},
    }
    feature_tokens = [
        F.concat_ws("=", F.lit(name), value) for name, value in feature_exprs.items()
    ]
    # Add an empty token to every link, so the model always has at least one feature to fit.
    return links.select(*LINK_KEY, F.array(F.lit(""), *feature_tokens).alias("traits"))


def train(features: DataFrame, labels: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the labeled links, or return None if there are none."""
    examples = materialize(features.join(labels.select(*LINK_KEY, "useful"), LINK_KEY))
    n_examples = examples.count()
    if not n_examples:
        return None
    reg_param = _PRIOR_PRECISION / n_examples
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=_NUM_LINK_FEATURES
        ),
        LogisticRegression(
            labelCol="useful", regParam=reg_param, standardization=False, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict_usefulness(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Predict each link's `probability` of being useful, defaulting to 0.5 without a model."""
    if model is None:
        return features.select(*LINK_KEY, F.lit(0.5).alias("probability"))
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(features).select(*LINK_KEY, probability)


def load(warehouse: Warehouse) -> PipelineModel:
    """Load the saved model to score new links without retraining."""
    return PipelineModel.load(warehouse.path("models", MODEL_NAME))


def train_and_rank(
    warehouse: Warehouse,
    inputs: Inputs,
    labels: DataFrame,
    test_from: date,
    settings: Settings,
) -> DataFrame:
    """Train on the links rated before `test_from`, save the model, and use it to rank all links."""
    features = materialize(build_link_features(inputs, settings))
    is_training = F.col("rated_at").cast("date") < test_from
    model = train(features, labels.filter(is_training))
    if model is not None:
        model.write().overwrite().save(warehouse.path("models", MODEL_NAME))
    split = F.when(is_training, "train").when(~is_training, "test").otherwise("unrated")
    links = predict_usefulness(model, features).join(labels, LINK_KEY, "left")
    scored = links.select(*LINK_KEY, split.alias("split"), "probability")
    return with_row_number(
        scored, "nit", [F.desc("probability"), F.asc("new_id")], "place"
    )
