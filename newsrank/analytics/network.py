"""Analysis of the company co-mention graph.

All functions take mention links: distinct `(nit, new_id)` where the article mentions the company.
An article that mentions n companies yields n * (n - 1) / 2 pairs. Groups and influence are
therefore computed on the bipartite company-article graph, at a cost linear in the links. Pairs are
generated only when required, using a tiled join to distribute the work across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.operators.counting import has_mention
from newsrank.operators.graphs import connected_components, iterate, propagate
from newsrank.operators.skew import lookup_join, tiled_join
from newsrank.sources.scratch import materialize

ALLIANCE = "Alianzas"

# Enumerate partners for articles that mention up to this many companies; use bitmaps above that.
LISTED_PARTNERS = 32
_BITS_PER_BITMAP = 32_768


def get_mention_links(mention_counts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the links whose article mentions the company by name, materialized for reuse."""
    return materialize(
        mention_counts.filter(has_mention("name")).select(
            "nit", "new_id", *extra_columns
        )
    )


def co_mentions(mentions: DataFrame) -> DataFrame:
    """Count shared articles and shared alliance articles for each pair of co-mentioned companies.

    `overlap` is the Jaccard similarity of the two companies' article sets. Requires `categoria_2`.
    """
    pairs = _count_company_pairs(mentions)
    for side in "ab":
        per_company = mentions.groupBy(F.col("nit").alias(f"nit_{side}"))
        pairs = lookup_join(
            pairs, per_company.agg(F.count("*").alias(f"n_{side}")), f"nit_{side}"
        )
    overlap = F.col("n_articles") / (F.col("n_a") + F.col("n_b") - F.col("n_articles"))
    return pairs.select(
        "nit_a", "nit_b", "n_articles", "n_alliance", overlap.alias("overlap")
    )


def get_co_mentioned_companies(mentions: DataFrame, nit: Column | int) -> DataFrame:
    """Return the companies co-mentioned with one client, with the same metrics as `co_mentions`.

    Cost and output size are linear in the links, however many companies an article mentions.
    """
    client_links = materialize(
        mentions.filter(F.col("nit") == nit).select("nit", "new_id")
    )
    partner_links = mentions.withColumnRenamed("nit", "partner")
    pairs = lookup_join(partner_links, client_links, "new_id").filter(
        F.col("nit") != F.col("partner")
    )
    pair_counts = pairs.groupBy("nit", "partner").agg(
        F.count("*").alias("n_articles"),
        F.count_if(F.col("categoria_2") == ALLIANCE).alias("n_alliance"),
    )
    union_size = (
        client_links.agg(F.count("*")).scalar() + F.col("count") - F.col("n_articles")
    )
    overlap = (F.col("n_articles") / union_size).alias("overlap")
    totals = partner_links.groupBy("partner").count()
    return pair_counts.join(totals, "partner").select(*pair_counts.columns, overlap)


def find_alliance_groups(
    mentions: DataFrame, companies: DataFrame, min_articles: int = 1
) -> DataFrame:
    """Assign each company to its connected component in the alliance graph. Requires `categoria_2`.

    Two companies share an edge if at least `min_articles` alliance articles mention both. A group
    is identified by its smallest tax id.
    """
    alliance_links = mentions.filter(F.col("categoria_2") == ALLIANCE)
    if min_articles == 1:
        # Linking each company to the article's smallest id gives the same components as all pairs.
        anchors = alliance_links.groupBy("new_id").agg(F.min("nit").alias("anchor"))
        edges = lookup_join(alliance_links, anchors, "new_id").select("nit", "anchor")
    else:
        edges = (
            _count_company_pairs(alliance_links)
            .filter(F.col("n_alliance") >= min_articles)
            .select("nit_a", "nit_b")
        )
    components = connected_components(edges).toDF("nit", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    company_ids = companies.select("nit").dropna().distinct()
    company_groups = company_ids.join(components, "nit", "left").withColumn(
        "group_id", F.coalesce("group_id", "nit")
    )
    return lookup_join(company_groups, group_sizes, "group_id", "left").select(
        "nit", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def company_influence(
    mentions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute company PageRank, weighting each edge by the pair's number of shared articles.

    A company contributes one equal share of its rank to each partner in each article. Each article
    therefore acts as an intermediate node that sums its companies' contributions and sends the
    total to all of them. An extra node per company subtracts the resulting self-contribution.
    """
    partner_counts = mentions.groupBy("new_id").agg(
        (F.count("*") - 1).alias("n_others")
    )
    shared_links = materialize(
        lookup_join(mentions, partner_counts.filter(F.col("n_others") > 0), "new_id")
    )
    nodes = materialize(
        shared_links.groupBy("nit").agg(
            F.sum("n_others").alias("n_shares"),
            F.count("*").alias("n_articles"),
        )
    )
    article_edges = shared_links.select(
        "nit", F.concat(F.lit("a"), "new_id").alias("pool"), F.lit(1).alias("portions")
    )
    correction_edges = nodes.select(
        "nit",
        F.concat(F.lit("c"), "nit").alias("pool"),
        (-F.col("n_articles")).alias("portions"),
    )
    edges = materialize(
        lookup_join(
            article_edges.unionByName(correction_edges),
            nodes.select("nit", "n_shares"),
            "nit",
        )
    )
    gather_edges = edges.select("nit", "pool", (1 / F.col("n_shares")).alias("weight"))
    scatter_edges = edges.select("nit", "pool", F.col("portions").alias("weight"))
    uniform_rank = 1 / max(nodes.count(), 1)

    def update_ranks(ranks: DataFrame) -> DataFrame:
        contributions = propagate(
            propagate(ranks, gather_edges, "nit", "pool"), scatter_edges, "pool", "nit"
        )
        return contributions.withColumn(
            "value", (1 - damping) * uniform_rank + damping * F.col("value")
        )

    ranks = iterate(
        nodes.select("nit", F.lit(uniform_rank).alias("value")),
        update_ranks,
        iterations,
    )
    influence = ranks.withColumnRenamed("value", "influence")
    return count_distinct_partners(shared_links).join(influence, "nit")


def _count_company_pairs(mentions: DataFrame) -> DataFrame:
    left = mentions.select("new_id", F.col("nit").alias("nit_a"), "categoria_2")
    right = mentions.select("new_id", F.col("nit").alias("nit_b"))
    return (
        tiled_join(left, right, "new_id")
        .filter(F.col("nit_a") < F.col("nit_b"))
        .groupBy("nit_a", "nit_b")
        .agg(
            F.count("*").alias("n_articles"),
            F.count_if(F.col("categoria_2") == ALLIANCE).alias("n_alliance"),
        )
    )


def count_distinct_partners(shared_links: DataFrame) -> DataFrame:
    """Return each company's exact distinct partner count, from mention links with `n_others`.

    Companies mentioned in the same set of high-degree articles form a group with the same partners
    from those articles: the union of the article bitmaps, computed once per group. The few partners
    from low-degree articles are enumerated, and counted only if they are not in that union.
    """
    high_degree_links = shared_links.filter(
        F.col("n_others") >= LISTED_PARTNERS
    ).select("nit", "new_id")
    low_degree_links = shared_links.filter(F.col("n_others") < LISTED_PARTNERS).select(
        "nit", "new_id"
    )
    article_set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "new_id")) for seed in range(2))
    )
    company_groups = high_degree_links.groupBy("nit").agg(
        article_set_hash.alias("circle")
    )
    bit_positions = materialize(
        company_groups.withColumn("seat", F.monotonically_increasing_id())
    ).select(
        "nit",
        "circle",
        F.expr(f"seat div {_BITS_PER_BITMAP}").alias("chunk"),
        (F.col("seat") % _BITS_PER_BITMAP).alias("bit"),
    )
    indexed_links = lookup_join(high_degree_links, bit_positions, "nit")
    article_bitmaps = indexed_links.groupBy("new_id", "chunk").agg(
        F.bitmap_construct_agg("bit").alias("bits")
    )
    group_bitmaps = materialize(
        lookup_join(
            indexed_links.select("circle", "new_id").distinct(),
            article_bitmaps,
            "new_id",
        )
        .groupBy("circle", "chunk")
        .agg(F.bitmap_or_agg("bits").alias("bits"))
    )
    group_partner_counts = group_bitmaps.groupBy("circle").agg(
        (F.sum(F.bitmap_count("bits")) - 1).alias("n")
    )
    high_degree_counts = lookup_join(
        bit_positions, group_partner_counts, "circle"
    ).select("nit", "n")

    pairs = low_degree_links.join(
        low_degree_links.toDF("partner", "new_id"), "new_id"
    ).select("nit", "partner")
    pairs = pairs.filter(F.col("nit") != F.col("partner")).distinct()
    pairs = lookup_join(pairs, bit_positions.select("nit", "circle"), "nit", "left")
    pairs = lookup_join(
        pairs,
        bit_positions.drop("circle").toDF("partner", "chunk", "bit"),
        "partner",
        "left",
    )
    byte = F.substring("bits", (F.col("bit") / 8).cast("int") + 1, 1)
    is_in_bitmap = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.col("bit") % 8)
    low_degree_counts = lookup_join(
        pairs, group_bitmaps, ["circle", "chunk"], "left"
    ).select("nit", (1 - F.zeroifnull(is_in_bitmap)).alias("n"))
    return (
        high_degree_counts.unionByName(low_degree_counts)
        .groupBy("nit")
        .agg(F.sum("n").alias("n_partners"))
    )
