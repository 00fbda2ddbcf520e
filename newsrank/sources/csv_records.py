"""Parse CSV text into records and fields (RFC 4180) using built-in Spark expressions.

The same grammar applies whether a file is read whole or in blocks. A quote at the start of a field
opens a quoted field only if the next unescaped quote, at any distance, is followed by a comma or a
line ending. Any other quote is treated as literal text, so an unmatched quote corrupts only its
own line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from newsrank.sources.scratch import materialize

# Each record becomes one row, and Spark cannot hold a row twice this size.
LONGEST_RECORD_BYTES = 1 << 30

# Possessive quantifiers avoid stack overflows on long inputs.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_LINE_END = r"\r?(?:\n|\z)"
_QUOTED = f'"{_QUOTED_CONTENT}"(?=,|{_LINE_END})'
_FIELD = f"(?>{_QUOTED}|{_UNQUOTED})"
_RECORD = rf"(?!{_LINE_END}|\A\uFEFF){_FIELD}(?:,{_FIELD})*+"
_FIELD_OF_RECORD = rf',("{_QUOTED_CONTENT}"(?=,|\z)|[^,]*+)'

# Per-line checks: whether the line has an unescaped quote, whether that quote can close a field,
# and whether the line ends in an unterminated quoted field.
_HAS_LONE_QUOTE = rf'\A{_QUOTED_CONTENT}"'
_HAS_CLOSING_QUOTE = rf"{_HAS_LONE_QUOTE}(?:,|{_LINE_END})"
_OPEN_FIELD = rf'"{_QUOTED_CONTENT}\z'
_ENDS_IN_OPEN_FIELD = rf"\A(?:(?>{_QUOTED}|(?!{_OPEN_FIELD})[^,]*+),)*+{_OPEN_FIELD}"

_BLOCK_KEY = ["file_id", "block"]
_RECORD_KEY = ["file_id", "modified_at", "record_no"]


def records(text: Column | str) -> Column:
    """Split a file's text into records, dropping the BOM, record terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_OF_RECORD), 1
    )


def is_broken(field: Column) -> Column:
    """Check whether a quoted field is unterminated or closes before its last character."""
    closes_early = F.replace(_strip_quotes(field), F.lit('""')).contains('"')
    return field.startswith('"') & (
        (field == '"') | ~field.endswith('"') | closes_early
    )


def value(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, become null."""
    unescaped = F.replace(_strip_quotes(field), F.lit('""'), F.lit('"'))
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble records from files read in blocks, using the same rules as `records`.

    Returns `(file_id, modified_at, record_no, raw, too_long)`. A file with no records yields one
    null header row. If a record is `too_long` to fit in a row, `raw` holds only its first line.

    Records are assembled within each block, which shuffles the text once. Only fragments of records
    that span a block boundary are shuffled a second time.
    """
    text = F.col("text")
    flagged_lines_df = materialize(
        lines_df.select(
            *_BLOCK_KEY,
            *("line", "modified_at", "text"),
            (~text.isin("", "\r")).alias("filled"),
            F.when(text.rlike(_HAS_LONE_QUOTE), text.rlike(_HAS_CLOSING_QUOTE)).alias(
                "closes"
            ),
            text.rlike(_ENDS_IN_OPEN_FIELD).alias("opens"),
            F.concat(F.lit('"'), text).rlike(_ENDS_IN_OPEN_FIELD).alias("reopens"),
        )
    )
    fragments_df = materialize(
        _extract_record_fragments(
            flagged_lines_df.join(_compute_block_states(flagged_lines_df), _BLOCK_KEY)
        )
    )
    single_block_df = fragments_df.filter(~F.col("is_cut")).select(
        *_RECORD_KEY, "text", F.lit(False).alias("too_long")
    )
    assembled_df = single_block_df.unionByName(
        _merge_record_fragments(fragments_df.filter("is_cut"))
    )
    records_df = assembled_df.select(
        *_RECORD_KEY, F.regexp_replace(text, r"\r\z", "").alias("raw"), "too_long"
    )
    non_empty_count = F.count_if("filled").alias("record_no")
    empty_files_df = (
        flagged_lines_df.groupBy("file_id", "modified_at")
        .agg(non_empty_count)
        .filter(F.col("record_no") == 0)
    )
    return records_df.unionByName(empty_files_df, allowMissingColumns=True)


def _strip_quotes(field: Column) -> Column:
    """Drop a field's first and last byte. Slicing bytes avoids the cost of counting characters."""
    return (
        field.cast("binary").substr(F.lit(2), F.octet_length(field) - 2).cast("string")
    )


def _compute_block_states(lines_df: DataFrame) -> DataFrame:
    """Compute the parser state that each block needs from the rest of its file.

    The state is whether the block starts `inside` quotes, how many records end `earlier`, and
    whether a quote it leaves open `closes_later`. Each block is evaluated for both start states,
    then a scan over one summary row per block selects the correct one.
    """
    file_window = Window.partitionBy("file_id")
    asc_window = file_window.orderBy("block")
    desc_window = file_window.orderBy(F.desc("block"))
    first_quote_closes = F.min_by(
        "closes", F.when(F.col("closes").isNotNull(), F.col("line"))
    )
    lookahead_df = (
        lines_df.groupBy(_BLOCK_KEY)
        .agg(first_quote_closes.alias("closes"))
        .select(
            *_BLOCK_KEY, _next_quote_closes_field(desc_window).alias("closes_later")
        )
    )
    agg_exprs = []
    for start_state in ("outside", "inside"):
        is_open = F.col(f"open_{start_state}")
        agg_exprs.append(F.max_by(is_open, "line").alias(f"open_{start_state}"))
        agg_exprs.append(
            F.count_if(F.col("filled") & ~is_open).alias(f"ends_{start_state}")
        )
    transitions_df = (
        _with_quote_state(lines_df.join(lookahead_df, _BLOCK_KEY))
        .groupBy(*_BLOCK_KEY, "closes_later")
        .agg(*agg_exprs)
    )
    return (
        _compose_transitions(transitions_df, asc_window)
        .withColumn("inside", F.lag("open_outside", default=False).over(asc_window))
        .withColumn(
            "earlier",
            F.zeroifnull(
                F.sum(_select_by_quote_state("ends")).over(
                    _preceding_rows_window(asc_window)
                )
            ),
        )
        .select(*_BLOCK_KEY, "closes_later", "inside", "earlier")
    )


def _extract_record_fragments(lines_df: DataFrame) -> DataFrame:
    """Return each record's `text` per block, with `is_cut` set if the record spans blocks."""
    is_open = F.col("open")
    is_non_empty = F.col("filled")
    prior_record_count = F.count_if(is_non_empty & ~is_open).over(
        _preceding_rows_window(Window.partitionBy(_BLOCK_KEY).orderBy("line"))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "text")))["text"]
    is_continuation = F.bool_or(
        F.col("inside") & (F.col("record_no") == F.col("earlier"))
    )
    return (
        _with_quote_state(lines_df)
        .withColumn("open", _select_by_quote_state("open"))
        .withColumn("record_no", F.col("earlier") + prior_record_count)
        .filter(is_non_empty | is_open)
        .groupBy("block", *_RECORD_KEY)
        .agg(
            F.array_join(sorted_lines, "\n").alias("text"),
            (is_continuation | F.max_by(is_open, "line")).alias("is_cut"),
        )
    )


def _merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    """Concatenate fragments into records, checking sizes first to keep every group bounded."""
    sizes_df = fragments_df.groupBy("file_id", "record_no").agg(
        (F.sum(F.octet_length("text") + 1) > LONGEST_RECORD_BYTES).alias("too_long"),
        F.min("block").alias("first_block"),
    )
    too_long = F.col("too_long")
    fragment_text = F.when(too_long, F.substring_index("text", "\n", 1)).otherwise(
        F.col("text")
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", fragment_text.alias("text")))
    )["text"]
    return (
        fragments_df.join(sizes_df, ["file_id", "record_no"])
        .filter(~too_long | (F.col("block") == F.col("first_block")))
        .groupBy(*_RECORD_KEY, too_long)
        .agg(F.array_join(sorted_fragments, "\n").alias("text"))
    )


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Flag whether a quoted field is open after each line, for both block start states."""
    block_window = Window.partitionBy(_BLOCK_KEY)
    closes_in_block = _next_quote_closes_field(block_window.orderBy(F.desc("line")))
    will_close = F.coalesce(closes_in_block, "closes_later", F.lit(False))
    transition_cols = {
        "open_outside": F.col("opens") & will_close,
        "open_inside": F.col("closes").isNull() | (F.col("reopens") & will_close),
    }
    return _compose_transitions(
        lines_df.withColumns(transition_cols), block_window.orderBy("line")
    )


def _compose_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's state transition with the cumulative one, for both start states.

    A transition preserves the state, flips it or resets it to a constant. The current state is thus
    the last reset value (or the start state if there is none) with all later flips applied.
    """
    outside = F.col("open_outside")
    inside = F.col("open_inside")
    flipped = F.col("flipped")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_reset = F.last(
        F.when(outside == inside, outside != flipped), ignorenulls=True
    ).over(running_window)
    state_cols = {
        "open_outside": F.coalesce(last_reset, F.lit(False)) != flipped,
        "open_inside": F.coalesce(last_reset, F.lit(True)) != flipped,
    }
    flip_count = F.count_if(outside & ~inside).over(running_window)
    return (
        transitions_df.withColumn("flipped", flip_count % 2 == 1)
        .withColumns(state_cols)
        .drop("flipped")
    )


def _next_quote_closes_field(desc_window: WindowSpec) -> Column:
    """Check whether the first unescaped quote after a line or block can close a field."""
    return F.last("closes", ignorenulls=True).over(_preceding_rows_window(desc_window))


def _select_by_quote_state(name: str) -> Column:
    return F.when(F.col("inside"), F.col(f"{name}_inside")).otherwise(
        F.col(f"{name}_outside")
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
