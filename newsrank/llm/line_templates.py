"""Boilerplate removal: drop lines whose template recurs across documents.

Lines are parsed with a fixed-depth tree, as in log parsing (He et al., "Drain: An Online Log
Parsing Approach with Fixed Depth Tree", 2017). Tokens containing a digit are masked up front. Each
line is assigned to a leaf by its token count and leading tokens. Within a leaf, a token is also
treated as variable if it is much rarer at its position than the line's typical token.
Unlike merging lines incrementally, this is independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.functions.arrays import (
    flatten_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    mix64,
    to_list_array,
)
from newsrank.llm.simhash import find_near_duplicate_groups
from newsrank.llm.words import (
    NON_WHITESPACE,
    Words,
    build_byte_class_table,
    split_oversized_text,
    is_oversized_text,
)
from newsrank.operators import skew
from newsrank.operators.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    rebatch_by_key,
)
from newsrank.operators.skew import semi_join, anti_join, lookup_join, spread
from newsrank.sources.scratch import materialize

# Leaves above this size have their tokens counted by a distributed aggregation, with equal results.
LEAF_TOKENS_PER_TASK = 1_000_000

_KEY_BYTES = 96
_TOKENS_AT_ONCE = 1 << 18
_WILDCARD_TOKEN = 0
_DIGIT = build_byte_class_table(bytes.isdigit)
_TEMPLATES_SCHEMA = "line long, template long"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for parsing lines and detecting recurring templates.

    A template found in at least `min_documents` documents is boilerplate. A sequence longer than
    `passage_tokens` tokens is unlikely to repeat by chance, so a line or run of lines that long is
    a repeated passage if a single earlier document contains all of its templates. Blank lines do
    not end a run.

    `leading_tokens` is the depth of the tree below the token count level. At least `constant_share`
    of a line's tokens are left unchanged. The rarest of these sets the baseline support, and tokens
    whose support is at most `variable_level` times the baseline are treated as variable.
    """

    min_documents: int = 5
    passage_tokens: int = 50
    leading_tokens: int = 2
    constant_share: float = 0.6
    variable_level: float = 0.5


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateConfig = TemplateConfig(),
    keep_first: bool = False,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines found by `find_recurring_lines` from `text`, and add `n_lines` and `n_dropped`.

    All rows and other columns are preserved; the two new columns replace any with the same name.
    Null text stays null and has zero lines, and text with all of its lines removed becomes empty.
    Empty input produces no rows. Very long texts are parsed one megabyte at a time with the same
    result; a line that spans chunks is buffered at four bytes per token.
    """
    return _remove_lines(
        docs, find_recurring_lines(docs, tree, keep_first, spare_copies)
    )


def _remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    dropped_lines = materialize(
        lines.groupBy("row_key").agg(F.collect_set("line_no").alias("dropped"))
    )
    row_struct = F.struct("*").alias("row")
    keyed_docs = docs.drop("n_lines", "n_dropped").select(_row_key(), row_struct)
    split_docs = _join_to_texts(
        keyed_docs, dropped_lines, "left", F.size("dropped")
    ).select("row", "dropped", F.split("row.text", "\n").alias("lines"))
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return split_docs.select(
        F.col("row")
        .withField("text", F.coalesce(cleaned_text, "row.text"))
        .alias("row"),
        F.zeroifnull(F.array_size("lines")).alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def _join_to_texts(
    texts: DataFrame, lookup: DataFrame, how: str, n_lines: Column
) -> DataFrame:
    """Join on `row_key`, broadcasting `lookup` if it is small enough to avoid shuffling texts."""
    (lookup_bytes,) = lookup.agg(F.zeroifnull(F.sum(_KEY_BYTES + 4 * n_lines))).first()
    can_broadcast = lookup_bytes <= skew.BROADCAST_BYTES
    return lookup_join(
        texts, F.broadcast(lookup) if can_broadcast else lookup, "row_key", how
    )


def find_recurring_lines(
    docs: DataFrame,
    tree: TemplateConfig = TemplateConfig(),
    keep_first: bool = False,
    spare_copies: bool = False,
) -> DataFrame:
    """Return `(doc_id, row_key, line_no, template, n_documents)` for lines whose template recurs.

    Lines are split on line feeds and numbered from 0; tokens are split on ASCII whitespace. Blank
    lines never recur, and lines with only variable tokens must match verbatim. Each template is
    counted once per document, and rows with the same id and text count as one document. `row_key`
    is the hash of id and text, and the id may be null.

    A repeated passage is kept in the document with the smallest id, however many contain it.
    `keep_first` does the same for shorter boilerplate, so no duplicate group is removed entirely.

    Use `spare_copies` when the texts are later passed to `find_near_duplicate_groups`, which only
    detects intact duplicates. Only documents containing a line of a repeated passage are
    fingerprinted. Any that are grouped with a smaller id after boilerplate removal count as
    duplicates and keep their passages. However, removing a passage from the group's first document
    may break the match, so in that case its duplicates have their passages removed as usual.
    Lines that do not recur are always kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), _row_key(), "text")
    schema = "doc_id long, row_key long, line_no int, place int, leaf long, line long, n_tokens int"
    occurrences = materialize(
        map_batches(texts, partial(_iter_line_occurrences, tree=tree), schema)
    )
    templates = materialize(_generalise_lines(texts, occurrences, tree))
    template = F.coalesce("template", "line").alias("template")
    parsed_lines = lookup_join(occurrences, templates, "line", "left").select(
        "doc_id", "row_key", "line_no", "place", "n_tokens", template
    )
    shared_templates = materialize(
        parsed_lines.groupBy("template")
        .agg(
            F.count_distinct("row_key").alias("n_documents"),
            F.min("doc_id").alias("first_id"),
        )
        .filter(F.col("n_documents") >= min(tree.min_documents, 2))
    )
    is_boilerplate = F.col("n_documents") >= tree.min_documents
    is_later_doc = ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    repeated_lines = materialize(
        lookup_join(parsed_lines, shared_templates, "template").distinct()
    )
    boilerplate = repeated_lines.filter(is_boilerplate)
    boilerplate = (
        boilerplate.filter(is_later_doc)
        if keep_first
        else _exclude_original_passages(boilerplate, is_later_doc, tree)
    )
    passages = _find_passage_lines(repeated_lines, tree)
    if spare_copies:
        passages = materialize(passages)
        candidate_keys = materialize(
            semi_join(repeated_lines, passages, "template").select("row_key").distinct()
        )
        candidate_docs = _join_to_texts(texts, candidate_keys, "left_semi", F.lit(0))
        candidate_boilerplate = lookup_join(
            boilerplate, candidate_keys, "row_key", "left_semi"
        )
        duplicates = _find_confirmed_duplicates(
            _remove_lines(candidate_docs.drop("row_key"), candidate_boilerplate),
            passages,
        )
        passages = lookup_join(passages, duplicates, "doc_id", "left_anti")
    recurring_lines = boilerplate.unionByName(passages)
    return recurring_lines.select(
        "doc_id", "row_key", "line_no", "template", "n_documents"
    )


def _exclude_original_passages(
    boilerplate: DataFrame, is_later_doc: Column, tree: TemplateConfig
) -> DataFrame:
    """Filter out boilerplate lines that form a passage in the first document containing them."""
    run_id = F.col("place") - F.row_number().over(
        Window.partitionBy("row_key").orderBy("place")
    )
    n_original_tokens = F.sum(F.when(~is_later_doc, F.col("n_tokens"))).over(
        Window.partitionBy("row_key", "run")
    )
    with_run_stats = boilerplate.withColumn("run", run_id).withColumn(
        "own_tokens", n_original_tokens
    )
    is_short = F.col("own_tokens") <= tree.passage_tokens
    return with_run_stats.filter(is_later_doc | is_short).select(boilerplate.columns)


def _find_passage_lines(repeated_lines: DataFrame, tree: TemplateConfig) -> DataFrame:
    """Return the non-boilerplate lines in `repeated_lines` that belong to a repeated passage."""
    is_infrequent = F.col("n_documents") < tree.min_documents
    docs_by_template = (
        repeated_lines.filter(is_infrequent)
        .groupBy("template")
        .agg(F.collect_set("doc_id").alias("ids"))
    )
    # Boilerplate occurs in too many documents to collect; only the ids of surrounding lines matter.
    preceding_ids, following_ids = (
        F.last("ids", ignorenulls=True).over(
            Window.partitionBy("row_key").orderBy(order)
        )
        for order in (F.asc("place"), F.desc("place"))
    )
    candidates = (
        lookup_join(repeated_lines, docs_by_template, "template", "left")
        .withColumns({"above": preceding_ids, "below": following_ids})
        .withColumn("ids", F.flatten(F.array_compact(F.array("above", "below"))))
        .select(
            *repeated_lines.columns, F.explode(F.array_distinct("ids")).alias("source")
        )
        .filter(F.isnull("doc_id") | (F.col("source") < F.col("doc_id")))
    )
    source_templates = repeated_lines.select(
        "template", F.col("doc_id").alias("source")
    )
    source_window = Window.partitionBy("row_key", "source").orderBy("place")
    run_tokens = F.sum("n_tokens").over(Window.partitionBy("row_key", "source", "run"))
    return (
        lookup_join(candidates, source_templates, ["template", "source"], "left_semi")
        .withColumn("run", F.col("place") - F.row_number().over(source_window))
        .withColumn("run_tokens", run_tokens)
        .filter(is_infrequent & (F.col("run_tokens") > tree.passage_tokens))
        .select(repeated_lines.columns)
        .distinct()
    )


def _find_confirmed_duplicates(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the `doc_id` of near duplicates whose group's first document is not in `passages`."""
    duplicates = find_near_duplicate_groups(texts).filter(
        F.col("component_id") < F.col("doc_id")
    )
    modified_ids = passages.select(F.col("doc_id").alias("component_id"))
    return materialize(
        anti_join(duplicates, modified_ids, "component_id").select("doc_id")
    )


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key")


def _generalise_lines(
    texts: DataFrame, occurrences: DataFrame, tree: TemplateConfig
) -> DataFrame:
    """Return `(line, template)` for distinct lines that have a variable token within their leaf."""
    has_variants = (F.min("line") != F.max("line")).alias("varied")
    leaf_stats = occurrences.groupBy("leaf").agg(
        F.sum("n_tokens").alias("n_tokens"), has_variants
    )
    skewed_leaves = materialize(
        leaf_stats.filter(F.col("n_tokens") > LEAF_TOKENS_PER_TASK).drop("n_tokens")
    )
    schema = "leaf long, line long, tokens array<int>"
    lines = map_batches(
        texts.select("text"), partial(_iter_distinct_lines, tree=tree), schema
    )

    non_skewed_lines = spread(
        lookup_join(lines, skewed_leaves, "leaf", "left_anti"), "leaf"
    )
    sorted_lines = non_skewed_lines.sortWithinPartitions("leaf", "line")
    templates = map_batches(
        sorted_lines, partial(_generalise_leaves, tree=tree), _TEMPLATES_SCHEMA
    )
    # A leaf with one distinct line has no variable tokens, however long or frequent the line is.
    skewed_leaves = skewed_leaves.filter("varied")
    if skewed_leaves.isEmpty():
        return templates
    lines_with_support = _with_token_support(
        materialize(lookup_join(lines, skewed_leaves, "leaf", "left_semi").distinct())
    )
    return templates.unionByName(
        map_batches(
            lines_with_support,
            partial(_generalise_by_support, tree=tree),
            _TEMPLATES_SCHEMA,
        )
    )


def _with_token_support(lines: DataFrame) -> DataFrame:
    """Add each token's support: how many distinct lines in its leaf have it at that position."""
    join_keys = ["leaf", "position", "token"]
    tokens = lines.select(
        "leaf", "line", F.posexplode("tokens").alias("position", "token")
    )
    tokens_with_support = lookup_join(
        tokens, tokens.groupBy(join_keys).agg(F.count("*").alias("support")), join_keys
    )
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("position", "token", "support"))
    )
    return (
        tokens_with_support.groupBy("line")
        .agg(sorted_fields.alias("fields"))
        .select("line", F.col("fields.token").alias("tokens"), "fields.support")
    )


class _TokenizedLines:
    """The non-blank lines in a batch of consecutive lines, with hashes of their masked tokens.

    Takes the output of `_hash_tokens`. `number` is a line's index among all lines of its text, and
    `place` is its index among the non-blank ones.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        line_offsets: np.ndarray,
        tree: TemplateConfig,
    ) -> None:
        non_blank_indices = np.flatnonzero(counts)
        self.counts = counts[non_blank_indices]
        self.text = np.searchsorted(line_offsets, non_blank_indices, "right") - 1
        self.number = non_blank_indices - line_offsets[self.text]
        self.place = concat_ranges(0, np.bincount(self.text))
        self.tokens = _mask_digit_tokens(tokens, self.counts)
        self.key = _hash_sequences(self.tokens, self.counts)
        depth = np.minimum(self.counts, tree.leading_tokens)
        leading_tokens = self.tokens[
            concat_ranges(counts_to_offsets(self.counts)[:-1], depth)
        ]
        self.leaf = _hash_sequences(leading_tokens, depth) + self.counts


def _iter_tokenized_lines(
    texts: pa.Array, tree: TemplateConfig
) -> Iterator[_TokenizedLines]:
    """Yield the tokenized lines of `texts`, processing an oversized text one chunk at a time."""
    if not is_oversized_text(texts):
        yield _TokenizedLines(*_hash_tokens(texts), tree)
        return
    n_lines = n_non_blank = 0
    for tokens, counts in _iter_complete_lines(texts):
        lines = _TokenizedLines(tokens, counts, np.zeros(1, np.int64), tree)
        lines.number += n_lines
        lines.place += n_non_blank
        n_lines = n_lines + len(counts)
        n_non_blank = n_non_blank + len(lines.counts)
        yield lines


def _iter_complete_lines(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tokens and token counts for the lines that end in each chunk of an oversized text."""
    buffer = []
    for tokens, counts, _ in map(_hash_tokens, split_oversized_text(text)):
        complete, remainder = np.split(tokens, [len(tokens) - counts[-1]])
        if len(counts) > 1:
            counts[0] += sum(map(len, buffer))
            complete = np.concatenate([*buffer, complete])
            buffer = []
            yield complete, counts[:-1]
        buffer.append(remainder)
    last_line, buffer = np.concatenate(buffer), []
    yield last_line, np.array([len(last_line)])


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, token counts per line, and the index of each text's first line.

    The lowest bit of a hash is 0 if the token contains a digit, and 1 otherwise.
    """
    words = Words.split(texts, NON_WHITESPACE)
    # Every text, and therefore every line, is preceded by a line feed; one more follows the last.
    newline_positions = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    newline_positions = newline_positions[newline_positions <= words.text_ends[-1]]
    digit_positions = np.flatnonzero(np.frombuffer(words.data.translate(_DIGIT), bool))
    tokens = (words.hashes() | 1).astype(np.int32)
    tokens[np.searchsorted(words.starts, digit_positions, "right") - 1] &= ~1
    counts = np.diff(np.searchsorted(words.starts, newline_positions))
    return tokens, counts, np.searchsorted(newline_positions, words.text_starts - 1)


def _mask_digit_tokens(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Replace tokens containing a digit with the wildcard, unless the line has no other tokens."""
    is_constant = (tokens.astype(np.int8) & 1).view(bool)
    has_constant = np.logical_or.reduceat(is_constant, counts_to_offsets(counts)[:-1])
    masked = tokens | 1
    masked[np.repeat(has_constant, counts) & ~is_constant] = _WILDCARD_TOKEN
    return masked


def _hash_with_position(tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack each token hash and its position into a 64-bit key."""
    return (positions + 1).view(np.uint64) << 32 | tokens.view(np.uint32)


def _hash_sequences(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    offsets = counts_to_offsets(counts)
    hashes = np.zeros(len(counts), np.uint64)
    for start in range(0, len(tokens), _TOKENS_AT_ONCE):
        chunk = tokens[start : start + _TOKENS_AT_ONCE]
        bounds = np.clip(offsets - start, 0, len(chunk))
        positions = concat_ranges(np.maximum(start - offsets[:-1], 0), np.diff(bounds))
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(mix64(_hash_with_position(chunk, positions)), out=prefix_sums[1:])
        hashes += np.diff(prefix_sums[bounds])
    return hashes.view(np.int64)


def _iter_line_occurrences(batches: Batches, tree: TemplateConfig) -> Iterator[Columns]:
    for chunk in split_batches(batches, "text"):
        for lines in _iter_tokenized_lines(chunk["text"], tree):
            key_columns = (
                chunk[name].take(lines.text) for name in ("doc_id", "row_key")
            )
            yield *key_columns, lines.number, lines.place, lines.leaf, lines.key, lines.counts


def _iter_distinct_lines(batches: Batches, tree: TemplateConfig) -> Iterator[Columns]:
    for chunk in split_batches(batches, "text"):
        for lines in _iter_tokenized_lines(chunk["text"], tree):
            line_keys, first_indices = np.unique(lines.key, return_index=True)
            yield lines.leaf[first_indices], line_keys, to_list_array(
                lines.tokens, lines.counts
            ).take(first_indices)


def _generalise_leaves(batches: Batches, tree: TemplateConfig) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "leaf"):
        leaf_keys = batch["leaf"].to_numpy()
        line_keys = batch["line"].to_numpy()
        distinct_rows = find_run_offsets(leaf_keys, line_keys)[:-1]
        n_lines = np.diff(find_run_offsets(leaf_keys[distinct_rows]))
        rows = distinct_rows[np.repeat(n_lines > 1, n_lines)]
        tokens, counts = flatten_list_array(batch["tokens"].take(rows))
        # All lines in a leaf share the token positions of the leaf's first line.
        leaf_offsets = counts_to_offsets(counts)[
            np.searchsorted(leaf_keys[rows], leaf_keys[rows])
        ]
        token_keys = _hash_with_position(tokens, concat_ranges(leaf_offsets, counts))
        _, inverse, support = np.unique(
            token_keys, return_inverse=True, return_counts=True
        )
        yield _build_templates(line_keys[rows], tokens, counts, support[inverse], tree)


def _generalise_by_support(batches: Batches, tree: TemplateConfig) -> Iterator[Columns]:
    for chunk in split_batches(batches, "tokens"):
        (tokens, counts), (support, _) = flatten_list_array(
            chunk["tokens"]
        ), flatten_list_array(chunk["support"])
        yield _build_templates(chunk["line"].to_numpy(), tokens, counts, support, tree)


def _build_templates(
    line_keys: np.ndarray,
    tokens: np.ndarray,
    counts: np.ndarray,
    support: np.ndarray,
    tree: TemplateConfig,
) -> Columns:
    sorted_support = support[np.lexsort((-support, counts_to_parent_indices(counts)))]
    n_constant = np.clip(
        np.ceil(tree.constant_share * counts).astype(np.int64), 1, counts
    )
    baseline_support = sorted_support[counts_to_offsets(counts)[:-1] + n_constant - 1]
    is_variable = support <= np.repeat(baseline_support, counts) * tree.variable_level
    template_keys = _hash_sequences(
        np.where(is_variable, _WILDCARD_TOKEN, tokens), counts
    )
    is_changed = template_keys != line_keys
    return line_keys[is_changed], template_keys[is_changed]
