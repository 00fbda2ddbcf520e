"""Five-stage pipeline that converts crawled documents into training tokens.

Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` contains the `benchmark` table.
All stages but the last preserve their input columns. `docs` requires `doc_id`, `text` and `lang`;
any of them may be null, and the table may be empty.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.llm import piece_encoding
from newsrank.llm.decontamination import find_benchmark_matches
from newsrank.llm.languages import fit_language_model, with_languages
from newsrank.llm.line_templates import drop_template_lines
from newsrank.llm.queries import read_corpus_table
from newsrank.llm.selection import deduplicate_by_group, pack_rows, exclude_ids
from newsrank.llm.simhash import find_near_duplicate_groups
from newsrank.session import build_session, tune
from newsrank.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mainly in one of the languages learned from the `lang` labels.

    Texts that are null or contain no letters are dropped. If no row has a `lang`, there is no
    training data, so all other documents are kept. As the first stage, this also applies the
    library's runtime defaults to the session.
    """
    tune(spark)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified = with_languages(pack_rows(docs), model)
    return identified.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, and drop documents that become blank.

    A template is kept in its first document; otherwise a heavily duplicated text would be lost
    entirely. Only duplicates that the next stage is guaranteed to remove keep their repeated
    passages, and non-recurring lines are never removed. `n_chars`, if present, is updated to match.
    """
    # Blank the packed copy of the text to avoid shuffling it twice.
    packed = pack_rows(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    cleaned = drop_template_lines(packed, keep_first=True, spare_copies=True)
    is_changed = F.col("n_dropped") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    retained = cleaned.filter(~is_changed | F.col("text").rlike(r"\S"))
    return retained.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping one row with the smallest id, even if that id repeats.

    Rows with a null id belong to no group and are kept.
    """
    return deduplicate_by_group(
        docs, find_near_duplicate_groups(docs, shingle_words=4, radius=4)
    )


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain a benchmark item, and all rows with the same id."""
    return exclude_ids(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `(doc_id, ids, n_tokens, lossless)`: SentencePiece ids with a round-trip check."""
    return piece_encoding.encode(docs, piece_encoding.read_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_copies),
    ("sentencepiece_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in `sf_dir`, materializing each result in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn crawled documents into training tokens.")
    parser.add_argument(
        "--tables", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--save", required=True, help="new folder for the tokens as Parquet"
    )
    args = parser.parse_args()
    run_pipeline(build_session(), args.tables).write.parquet(args.save)


if __name__ == "__main__":
    main()
