"""Test incremental top-three updates against a full recompute, using synthetic links."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest

from newsrank.config import CLIENT, DISCARDED, OTHER, SECTOR, UNRELATED
from newsrank.operators import standings
from newsrank.operators.ranking import top_k_per_client
from newsrank.plans.stages import score_links
from newsrank.queries import SETTINGS
from newsrank.streaming import links
from tests.support import Stopped, create_df, collect_sorted, stopping_at

CLASSIFIED_LINKS_SCHEMA = ", ".join(
    [
        "nit bigint, new_id string, fuente string, news_final_date string",
        "categoria_1 string, categoria_2_f string",
        *(f"{topic.intensity} bigint" for topic in SETTINGS.topics),
    ]
)
LABELS = [OTHER, *(topic.label for topic in SETTINGS.topics[:2])]


def generate_classified_links(link_ids, ages, sources=("a", "a", "b", None)):
    """Generate classified links with many ties, about half of them for a single client.

    Ages are in days. An age of None produces an unparseable date.
    """
    rng = random.Random(link_ids[0])

    def make_link(link_id):
        age = rng.choice(ages)
        relevance = rng.choice([CLIENT, SECTOR, UNRELATED])
        news_date = "someday" if age is None else str(SETTINGS.as_of - timedelta(age))
        label = DISCARDED if relevance == UNRELATED else rng.choice(LABELS)
        nit = rng.choice([0, 0, 1, 2 + link_id % 5])
        intensities = [rng.randrange(4) for _ in SETTINGS.topics]
        return (
            nit,
            f"new{link_id}",
            rng.choice(sources),
            news_date,
            relevance,
            label,
            *intensities,
        )

    return list(map(make_link, link_ids))


def collect_top_three(scored_df):
    top_df = top_k_per_client(scored_df)
    return collect_sorted(
        top_df.select("nit", "new_id", "categoria", "score1", "recomendacion")
    )


@pytest.mark.parametrize("ages", [[-9, -5, -2], [-3, 0], [None]])
def test_candidates_preserve_top_three_with_future_or_invalid_dates(
    spark, few_tasks, ages
):
    links_df = create_df(
        spark, generate_classified_links(range(1_500), ages), CLASSIFIED_LINKS_SCHEMA
    )
    summaries = standings.select_candidates(
        links_df, SETTINGS
    ), standings.build_link_histogram(links_df, SETTINGS)
    scored_df = standings.score_candidates(*summaries, SETTINGS)
    assert collect_top_three(scored_df) == collect_top_three(
        score_links(links_df, SETTINGS)
    )


def test_incremental_top_three_matches_full_recompute_after_each_batch(
    spark, few_tasks, warehouse
):
    updated_settings = replace(
        SETTINGS, as_of=SETTINGS.as_of + timedelta(5), sector_weight=3
    )
    batches = [
        (
            generate_classified_links(range(3_000), [None, -1, *range(1, 9)]),
            None,
            SETTINGS,
        ),
        (
            generate_classified_links(range(3_000, 9_000), [0, 2, 400], "bbc"),
            links.LIVE_TOP,
            updated_settings,
        ),
        (
            generate_classified_links(range(9_000, 9_020), [1, 3]),
            links.LIVE_CANDIDATES,
            updated_settings,
        ),
    ]
    all_rows = []
    for batch_id, (rows, failing_table, settings) in enumerate(batches):
        batch_df = create_df(spark, rows, CLASSIFIED_LINKS_SCHEMA)
        all_rows = all_rows + rows
        if failing_table:
            with pytest.raises(Stopped), stopping_at(failing_table):
                links.update_top_recommendations(
                    batch_df, batch_id, warehouse, SETTINGS
                )
        stored_df = links.update_top_recommendations(
            batch_df, batch_id, warehouse, settings
        )
        assert collect_sorted(stored_df) == collect_top_three(
            score_links(create_df(spark, all_rows, CLASSIFIED_LINKS_SCHEMA), settings)
        )
    assert warehouse.read(links.LIVE_CANDIDATES).count() < len(all_rows) / 9
