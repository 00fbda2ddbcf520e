"""Unsupervised clustering of articles by text and of clients by news category distribution."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.config import Settings
from newsrank.learning.features import (
    SEED,
    NUM_WORD_FEATURES,
    compute_subject_weight,
    with_words,
)
from newsrank.operators.classification import is_relevant
from newsrank.sources.scratch import materialize


def cluster_articles(articles: DataFrame, k: int = 12) -> DataFrame:
    """Assign each article a `cluster_id` using spherical k-means on hashed bag-of-words vectors.

    Term frequencies are binary and scaled by `compute_subject_weight`, so a name repeated
    throughout an article does not outweigh its subject.
    """
    distinct_words = F.array_distinct("words").alias("words")
    tokenized = materialize(with_words(articles).select("new_id", distinct_words))
    if tokenized.isEmpty():
        return tokenized.select("new_id", F.lit(0).alias("cluster_id"))
    vectorizer = HashingTF(
        inputCol="words", outputCol="present", numFeatures=NUM_WORD_FEATURES
    )
    binary_tf = vectorizer.setBinary(True).transform(tokenized).drop("words")
    idf_model = IDF(inputCol="present").fit(binary_tf)
    idf = idf_model.idf.toArray()
    # The offset gives the empty token a weight, so an article with no words has a nonzero vector.
    weights = compute_subject_weight(idf, np.exp(-idf), idf_model.numDocs) + 0.01
    scaler = ElementwiseProduct(
        inputCol="present", outputCol="weighted", scalingVec=weights
    )
    normalizer = Normalizer(inputCol="weighted", outputCol="features")
    features = normalizer.transform(scaler.transform(binary_tf))
    kmeans = KMeans(
        k=k, distanceMeasure="cosine", maxIter=15, seed=SEED, predictionCol="cluster_id"
    )
    return kmeans.fit(features).transform(features).select("new_id", "cluster_id")


def segment_companies(
    classified: DataFrame, settings: Settings, k: int = 8
) -> DataFrame:
    """Assign each client a `segment_id` using k-means on its relevant links' category shares."""
    category = F.col("categoria_2_f")
    shares = F.array(
        *(F.avg((category == label).cast("int")) for label in settings.categories)
    )
    per_client = classified.filter(is_relevant()).groupBy("nit")
    profiles = materialize(
        per_client.agg(F.count("*").alias("n_relevant"), shares.alias("shares"))
    )
    # Spark's k-means requires at least two distinct points.
    if profiles.select("shares").distinct().count() < 2:
        return profiles.select("nit", "n_relevant", F.lit(0).alias("segment_id"))
    features = profiles.withColumn("features", array_to_vector("shares"))
    model = KMeans(k=k, tol=1e-3, seed=SEED, predictionCol="segment_id").fit(features)
    return model.transform(features).select("nit", "n_relevant", "segment_id")
