"""Language identification for documents that may mix languages.

Each text is split into short windows. A window is modelled as coming from a single language and
scored by the likelihood of its byte n-grams, and expectation-maximisation estimates the language
proportions. Languages are then selected greedily, largest share first, as long as each improves the
log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents", 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.functions.arrays import (
    flatten_list_array,
    counts_to_offsets,
    concat_ranges,
    to_list_array,
)
from newsrank.llm.words import (
    concat_texts,
    folded,
    is_oversized_text,
    iter_text_chunks,
    sliding_int_view,
)
from newsrank.operators.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    with_computed_columns,
)

UNDETERMINED = "und"

# N-grams are hashed into fixed buckets, so each language takes 1 MiB regardless of corpus size.
BUCKET_BITS = 18
MAX_LANGUAGES = 256

_NGRAM_BYTES = (2, 4)
_WINDOW_BYTES = 24
_WINDOWS_AT_ONCE = 1 << 15
# Smoothing mass: an n-gram unseen in every language is equally likely in all of them.
_UNSEEN_SHARE = 0.01
# Odds floor: limits how much one window, such as a name or an address, can penalise a language.
_MIN_ODDS = 1e-4
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-3

_LETTERS_ONLY = bytes(
    value if value > 127 or chr(value).isalpha() else ord(" ") for value in range(256)
)
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of every n-gram bucket per language, with languages sorted by name."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on rows with a non-null `lang` and at least one letter in `text`.

    Rows are not deduplicated. If no rows qualify, the model has no languages. Raises `ValueError`
    if there are more than `MAX_LANGUAGES` languages.
    """
    labelled_df = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    if (
        labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).count()
        > MAX_LANGUAGES
    ):
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    partial_counts_df = map_batches(
        labelled_df, _count_ngrams, "lang string, bucket int, n long"
    )
    totals_df = partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    grouped_df = totals_df.groupBy("lang").agg(
        F.collect_list(F.struct("bucket", "n")).alias("seen")
    )
    language_counts_df = grouped_df.select("lang", "seen.bucket", "seen.n")
    tables = sorted(
        map_batches(
            language_counts_df, _build_log_prob_tables, "lang string, logs binary"
        ).collect()
    )
    log_probs = np.frombuffer(b"".join(table.logs for table in tables), np.float32)
    return LanguageModel(
        tuple(table.lang for table in tables), log_probs.reshape(-1, 1 << BUCKET_BITS)
    )


def with_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> DataFrame:
    """Add language prediction columns, computed only from each row's full `text`.

    - `languages`: the selected languages with their shares, largest first, ties broken by name;
    - `lang_pred`: the primary language, i.e. the first entry of `languages`;
    - `score`: its share times its posterior probability on the text attributed to it.

    Each additional language must improve the log-likelihood by more than `penalty` + ln(windows) / 2.
    Null texts, texts without letters and all texts under an empty model get `und`, score 0 and an
    empty list. Duplicate rows get identical results, and existing columns with these names are
    overwritten. Empty input returns no rows. Very long texts are processed in chunks with the same
    result; the retained state takes a third of the text's size per language in the model.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        "text",
        lambda texts: _identify_languages(texts, broadcast_model.value, penalty),
        _RESULT_SCHEMA,
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Reduce texts to lower-case words and return the concatenated bytes and each text's length.

    Each word is preceded by one space, and a text's last word is followed by three.
    """
    data, offsets = concat_texts(folded(texts), " ", "   ")
    text_bytes = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8)
    keep_mask = text_bytes != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[np.concatenate([offsets[:-1], offsets[1:] - 1, offsets[1:] - 2])] = True
    return text_bytes[keep_mask], np.add.reduceat(
        keep_mask, offsets[:-1], dtype=np.int64
    )


def _iter_ngram_chunks(
    texts: pa.Array,
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield `_hash_ngrams` for the whole batch, or per window-aligned chunk of an oversized text."""
    if not is_oversized_text(texts):
        yield _hash_ngrams(*_normalize_texts(texts))
        return
    chunk_size = _WINDOWS_AT_ONCE * _WINDOW_BYTES
    buffer = bytearray(b" ")
    for chunk in iter_text_chunks(texts[0]):
        buffer += _normalize_texts(pa.array([chunk], pa.string()))[0][1:-2].tobytes()
        while len(buffer) >= chunk_size + 3:
            yield _hash_ngrams(
                np.frombuffer(buffer[: chunk_size + 3], np.uint8),
                np.array([chunk_size + 3]),
            )
            del buffer[:chunk_size]
    yield _hash_ngrams(
        np.frombuffer(buffer + b"  ", np.uint8), np.array([len(buffer) + 2])
    )


def _hash_ngrams(
    text_bytes: np.ndarray, sizes: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at every position per n-gram length, and each text's position count."""
    boundary_positions = (np.cumsum(sizes)[:-1, None] - [1, 2, 3]).ravel()
    ngrams = np.delete(sliding_int_view(text_bytes, 4).copy(), boundary_positions)
    buckets = [
        ((ngrams & (1 << 8 * length) - 1) * 0x9E3779B1 >> 32 - BUCKET_BITS).astype(
            np.intp
        )
        for length in _NGRAM_BYTES
    ]
    return buckets, sizes - 3


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(1 << BUCKET_BITS, np.int64)
    )
    for batch in split_batches(batches, "text"):
        batch = batch.filter(_has_letter(batch["text"]))
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for buckets_by_length, _ in _iter_ngram_chunks(texts):
                for buckets in buckets_by_length:
                    np.add.at(counts[language.as_py()], buckets, 1)
    for label, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.repeat(label, len(buckets)), buckets, bucket_counts[buckets]


def _build_log_prob_tables(batches: Batches) -> Iterator[Columns]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        (buckets, _), (counts, _) = flatten_list_array(
            row["bucket"]
        ), flatten_list_array(row["n"])
        probabilities = np.full(1 << BUCKET_BITS, _UNSEEN_SHARE / (1 << BUCKET_BITS))
        probabilities[buckets] += (1 - _UNSEEN_SHARE) * counts / counts.sum()
        yield row["lang"], [np.log(probabilities).astype(np.float32).tobytes()]


class _WindowBatch:
    """A batch of text windows and their likelihoods. Matrices have one row per language."""

    def __init__(
        self, buckets: list[np.ndarray], sizes: np.ndarray, model: LanguageModel
    ) -> None:
        self.counts = -(-sizes // _WINDOW_BYTES)
        self._first = counts_to_offsets(self.counts)[:-1]
        text_starts = np.repeat(counts_to_offsets(sizes)[:-1], self.counts)
        window_starts = text_starts + _WINDOW_BYTES * concat_ranges(0, self.counts)
        log_likelihoods = np.stack(
            [
                sum(
                    np.add.reduceat(log_probs.take(bucket_ids), window_starts)
                    for bucket_ids in buckets
                )
                for log_probs in model.log_probabilities
            ]
        )
        # Rescale because overlapping n-grams would otherwise count each byte several times.
        log_odds = (log_likelihoods - log_likelihoods.max(axis=0)) / sum(_NGRAM_BYTES)
        self.odds = np.maximum(np.exp(log_odds, dtype=float), _MIN_ODDS)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._first, axis=-1)

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return np.repeat(shares, self.counts, axis=1) * self.odds

    def responsibilities(self, shares: np.ndarray) -> np.ndarray:
        joint = self._joint(shares)
        joint /= joint.sum(axis=0)
        return joint

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return self.per_text(np.log(self._joint(shares).sum(axis=0)))

    def evidence(self, shares: np.ndarray) -> np.ndarray:
        """Return each language's log-likelihood on windows attributed to the primary language."""
        primary_lang = np.repeat(shares.argmax(axis=0), self.counts)
        weights = self.responsibilities(shares)[
            primary_lang, np.arange(len(primary_lang))
        ]
        return self.per_text(np.log(self.odds) * weights)


class _TextWindows:
    """All windows for a batch of texts, with statistics summed across chunks."""

    def __init__(self, texts: pa.Array, model: LanguageModel) -> None:
        self.portions = [
            _WindowBatch(*ngrams, model) for ngrams in _iter_ngram_chunks(texts)
        ]
        self.counts = sum(chunk.counts for chunk in self.portions)
        self.n_languages = len(model.languages)

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return sum(chunk.log_likelihood(shares) for chunk in self.portions)

    def best_shares(self, language_mask: np.ndarray) -> np.ndarray:
        """Estimate shares of the allowed languages by EM, checking convergence per text."""
        shares = language_mask / language_mask.sum(axis=0)
        unconverged = language_mask.sum(axis=0) > 1
        for _ in range(_MAX_ITERATIONS):
            if not unconverged.any():
                break
            expected_counts = sum(
                chunk.per_text(chunk.responsibilities(shares))
                for chunk in self.portions
            )
            delta = expected_counts / self.counts - shares
            shares += delta * unconverged
            unconverged &= np.abs(delta).max(axis=0) > _TOLERANCE
        return shares


def _select_language_shares(windows: _TextWindows, penalty: float) -> np.ndarray:
    """Choose each text's languages by forward selection and return their shares."""
    text_indices = np.arange(len(windows.counts))
    selected = np.zeros((windows.n_languages, len(text_indices)), bool)
    unrestricted_shares = windows.best_shares(~selected)
    upper_bound = windows.log_likelihood(unrestricted_shares)
    min_gain = penalty + np.log(windows.counts) / 2

    shares = np.zeros(selected.shape)
    best_loglik = np.full(len(text_indices), -np.inf)
    is_active = np.ones(len(text_indices), bool)
    for candidate in np.argsort(-unrestricted_shares, axis=0, kind="stable"):
        selected[candidate, text_indices] = is_active
        trial_shares = windows.best_shares(selected)
        trial_loglik = windows.log_likelihood(trial_shares)
        is_active &= trial_loglik - best_loglik > min_gain
        shares[:, is_active], best_loglik[is_active] = (
            trial_shares[:, is_active],
            trial_loglik[is_active],
        )
        is_active &= upper_bound - best_loglik > min_gain
        if not is_active.any():
            break
    return shares


def _compute_confidence(windows: _TextWindows, shares: np.ndarray) -> np.ndarray:
    """Compute the posterior of each text's primary language over the windows attributed to it."""
    primary_lang = shares.argmax(axis=0)
    evidence = sum(chunk.evidence(shares) for chunk in windows.portions)
    posterior = np.exp(evidence - evidence.max(axis=0))
    return posterior[primary_lang, np.arange(len(primary_lang))] / posterior.sum(axis=0)


def _identify_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Columns:
    labels = pa.array([UNDETERMINED, *model.languages])
    is_classifiable = _has_letter(texts) & bool(model.languages)
    shares = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    if is_classifiable.any():
        windows = _TextWindows(
            texts if is_classifiable.all() else texts.filter(is_classifiable), model
        )
        selected_shares = np.minimum(_select_language_shares(windows, penalty), 1)
        shares[is_classifiable, 1:] = selected_shares.T
        scores[is_classifiable] = selected_shares.max(axis=0) * _compute_confidence(
            windows, selected_shares
        )
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_present = sorted_shares > 0
    mixture = pa.StructArray.from_arrays(
        [labels.take(order[is_present]), pa.array(sorted_shares[is_present])],
        ["lang", "share"],
    )
    return (
        labels.take(order[:, 0]),
        scores,
        to_list_array(mixture, is_present.sum(axis=1)),
    )
