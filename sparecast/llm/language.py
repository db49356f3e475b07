"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams of all labelled texts are counted per partition and then summed. The resulting matrix of log probabilities has
a fixed number of rows regardless of corpus size, and is broadcast. A batch of texts is represented as a sparse matrix
of n-gram occurrences, and multiplying it by the model matrix scores all languages at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.arrays import bounded_batches, lengths_to_offsets
from sparecast.llm.expressions import sanitized_text
from sparecast.llm.frames import unique_column_name
from sparecast.sizing import ensure_min_parallelism

UNDETERMINED = "und"
# Maximum model size in 4-byte cells: enough for 256 languages at the default number of buckets.
MAX_MODEL_CELLS = 1 << 26
MIN_BUCKETS = 1 << 8

_SPACE = ord(" ")
# Map ASCII digits, punctuation and control characters to spaces, since they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
# The 32-bit golden ratio constant for multiplicative hashing, which mixes the high bits well.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_SIZE = 1 << 16
_LANGUAGE_BATCH_SIZE = 64


class NgramBlock(NamedTuple):
    """A sparse matrix of n-grams of one `length`. `rows` holds text indices and `starts` their offsets in `buckets`.

    N-grams that cross a text boundary go to a final sentinel bucket with zero weight.
    """

    length: int
    rows: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per bucket. Wide matrices are processed in column blocks."""
        if matrix.shape[1] <= _LANGUAGE_BATCH_SIZE:
            return np.add.reduceat(
                matrix.take(self.buckets, axis=0), self.starts, dtype=np.float64
            )
        blocks = np.hsplit(
            matrix, range(_LANGUAGE_BATCH_SIZE, matrix.shape[1], _LANGUAGE_BATCH_SIZE)
        )
        return np.hstack(
            [
                np.add.reduceat(block[self.buckets], self.starts, dtype=np.float64)
                for block in blocks
            ]
        )


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of one to `longest` lower-case characters, hashed into `2 ** bits` buckets."""

    longest: int = 4
    bits: int = 18

    def occurrences(self, texts: pa.Array) -> Iterator[NgramBlock]:
        """Yield all n-grams of the texts in blocks of bounded size."""
        code_points, offsets = _to_code_points(texts)
        padded = np.append(code_points, np.zeros(self.longest, np.uint32))
        for start in range(0, len(code_points), _CHUNK_SIZE):
            end = min(start + _CHUNK_SIZE, len(code_points))
            rows = np.arange(
                np.searchsorted(offsets, start, side="right") - 1,
                np.searchsorted(offsets, end),
            )
            hashes = np.zeros(end - start, np.uint32)
            cross_boundary = np.empty(0, np.int64)
            for shift in range(self.longest):
                hashes = (
                    (hashes ^ hashes >> 15) + padded[start + shift : end + shift]
                ) * _HASH_MULTIPLIER
                buckets = (hashes >> 32 - self.bits).astype(np.int64)
                buckets[cross_boundary] = 1 << self.bits
                yield NgramBlock(
                    shift + 1, rows, np.maximum(offsets[rows] - start, 0), buckets
                )
                last_starts = offsets[rows + 1] - 1 - shift
                cross_boundary = np.append(
                    cross_boundary,
                    last_starts[(last_starts >= start) & (last_starts < end)] - start,
                )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `log_probabilities` has one row per bucket, including the sentinel, and one column per language."""

    features: NgramFeatures
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    labelled: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the full `text` and the `lang` label of every row, without deduplication.

    Rows with a null `lang` or no letters are skipped, and if none remain the model has no languages. If the model would
    exceed `MAX_MODEL_CELLS`, the bucket count is halved until it can be broadcast. Raises `ValueError` if that would
    leave fewer than `MIN_BUCKETS` per label, since a column with that many distinct values is not a language column.
    """
    rows = labelled.select(F.col("lang").cast("string"), sanitized_text().alias("text"))
    examples = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    max_languages = MAX_MODEL_CELLS // MIN_BUCKETS
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang names more than {max_languages} languages")
    language_ids = {language: column for column, language in enumerate(doc_counts)}
    max_buckets = MAX_MODEL_CELLS // max(len(language_ids), 1)
    features = replace(features, bits=min(features.bits, max_buckets.bit_length() - 1))
    num_buckets = 1 << features.bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
        for batch in bounded_batches(batches):
            for language in batch["lang"].unique():
                for block in features.occurrences(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    np.add.at(totals[language.as_py()], block.buckets, 1)
        for language, counts in totals.items():
            buckets = np.flatnonzero(counts[:num_buckets])
            yield pa.record_batch(
                {
                    "cell": buckets * len(language_ids) + language_ids[language],
                    "n": counts[buckets],
                }
            )

    partial_counts = ensure_min_parallelism(examples).mapInArrow(
        count_ngrams, "cell long, n long"
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((num_buckets + 1, len(language_ids)), np.float32)
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    # N-grams unseen in training get zero weight. They would otherwise favour the language with the least text.
    is_known = counts.any(axis=1)
    smoothed = counts[is_known] + smoothing
    counts[is_known] = np.log(smoothed / smoothed.sum(axis=0, dtype=np.float64))
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(features, tuple(language_ids), np.log(priors), counts)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, the most likely language of each full text, and a `score` from 0 to 1.

    The score is that language's probability multiplied by the fraction of the text's characters seen in training, so
    text in an unseen script scores low.

    Rows are scored independently using only `text`, so ids, duplicates and other columns have no effect, and empty
    input returns no rows. Text that is null or has no letters gets `und` and score 0, as does every text if the model
    has no languages. Ties go to the label that sorts first.
    """
    features = model.features
    log_priors = model.log_priors
    labels = [*model.languages, UNDETERMINED]
    is_known = model.log_probabilities.any(axis=1)
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (model.log_probabilities, np.column_stack([is_known, ~is_known]))
    )

    def classify(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(log_priors))
        score = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if len(log_priors) and has_letters.any():
            log_probabilities, vocab_indicators = broadcast_tables.value
            log_likelihoods, char_counts = (
                np.zeros((has_letters.sum(), table.shape[1]))
                for table in broadcast_tables.value
            )
            for block in features.occurrences(texts.filter(has_letters)):
                log_likelihoods[block.rows] += block.times(log_probabilities)
                if block.length == 1:
                    char_counts[block.rows] += block.times(vocab_indicators)
            # Every n-gram length covers the same characters, so average the log likelihoods across lengths.
            log_joint = log_likelihoods / features.longest + log_priors
            label_indices[has_letters] = log_joint.argmax(axis=1)
            probability = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            score[has_letters] = (
                probability * char_counts[:, 0] / char_counts.sum(axis=1)
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(label_indices), pa.array(score)],
            ["lang_pred", "score"],
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = bounded_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([classify(batch["text"]) for batch in batches])

    result_column = unique_column_name(docs, "prediction")
    # Marked non-deterministic only so that a downstream filter does not make Spark evaluate the UDF twice.
    predicted = docs.withColumn(
        result_column, predict.asNondeterministic()(sanitized_text())
    )
    return predicted.withColumns(
        {field: F.col(result_column)[field] for field in ("lang_pred", "score")}
    ).drop(result_column)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows, unchanged, for which `identify_language` detects a language scoring at least `min_score`."""
    scored = identify_language(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the texts, lower-cased with one space around each word."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    padded = [f" {text.translate(_LETTERS_ONLY).decode()} " for text in lowered]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    is_space = code_points == _SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return code_points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
