"""Collaborative filtering: recommend articles that are relevant to clients with similar news."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.operators.classification import is_relevant
from newsrank.operators.graphs import iterate
from newsrank.operators.ordering import with_row_number, top_k
from newsrank.operators.skew import lookup_join
from newsrank.schemas import LINK_KEY
from newsrank.sources.scratch import materialize


def find_peer_groups(relevant_links: DataFrame, iterations: int = 3) -> DataFrame:
    """Assign each client a `peer_group` by label propagation on the client-article graph.

    Each client starts in its own group. In each iteration, an article takes its group by a weighted
    vote of its clients, then a client by a vote of its shared articles (Raghavan, Albert and
    Kumara, 2007). No client pairs are generated. A client's weight decreases with the number of
    digits in its link count; otherwise a high-degree client would pull all others into its group.
    Clients with no shared articles get no group.
    """
    shared_articles = (
        relevant_links.groupBy("new_id").count().filter(F.col("count") > 1)
    )
    weights = relevant_links.groupBy("nit").agg(
        F.floor(60 / F.length(F.count("*"))).alias("votes")
    )
    edges = lookup_join(
        relevant_links.select(LINK_KEY), shared_articles, "new_id", "left_semi"
    )
    edges = materialize(lookup_join(edges, weights, "nit"))

    def propagate_labels(labels: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        neighbor_labels = lookup_join(edges, labels, src_col).groupBy(
            dst_col, "peer_group"
        )
        label_weights = neighbor_labels.agg(F.sum("votes").alias("votes")).groupBy(
            dst_col
        )
        sort_key = F.struct("votes", F.xxhash64("peer_group"))
        return label_weights.agg(F.max_by("peer_group", sort_key).alias("peer_group"))

    def update_labels(labels: DataFrame) -> DataFrame:
        return propagate_labels(
            propagate_labels(labels, "nit", "new_id"), "new_id", "nit"
        )

    return iterate(
        weights.select("nit", F.col("nit").alias("peer_group")),
        update_labels,
        iterations,
    )


def recommend_from_peers(links: DataFrame, k: int = 5) -> DataFrame:
    """Recommend up to `k` articles per client that are relevant to its peers but not linked to it.

    `links` contains all valid links with their relevance level and `news_date`. `score` is the
    fraction of the client's peers for whom the article is relevant; ties go to the newer article.
    """
    links = materialize(links.select(*LINK_KEY, "categoria_1", "news_date"))
    relevant_links = links.filter(is_relevant())
    members = find_peer_groups(relevant_links)
    peer_counts = materialize(
        lookup_join(relevant_links, members, "nit")
        .groupBy("peer_group", "new_id", "news_date")
        .agg(F.count("*").alias("n_peers"))
    )
    order = [F.desc("n_peers"), F.desc_nulls_last("news_date"), F.asc("new_id")]
    ranked_articles = with_row_number(peer_counts, "peer_group", order, "position")

    # For a client with n existing links, the top k lie within the first n + k of its group's
    # ranking. Join only the pages covering those positions, so the work is linear in the links.
    sizes = members.groupBy("peer_group").agg((F.count("*") - 1).alias("n_others"))
    clients = lookup_join(
        members.join(links.groupBy("nit").count(), "nit"), sizes, "peer_group"
    )
    candidates = lookup_join(
        clients.withColumn(
            "page",
            F.explode(F.sequence(F.lit(1), _get_page_number(F.col("count") + k))),
        ),
        ranked_articles.withColumn("page", _get_page_number(F.col("position"))),
        ["peer_group", "page"],
    )
    top_links = top_k(
        candidates.join(links, LINK_KEY, "left_anti"), ["nit"], [F.asc("position")], k
    )
    score = (F.col("n_peers") / F.col("n_others")).alias("score")
    return top_links.select(*LINK_KEY, "peer_group", "n_peers", score, "place")


def _get_page_number(position: Column) -> Column:
    """Bucket positions into pages that double in size: 1, then 2 to 3, then 4 to 7."""
    return F.length(F.bin(position))
