"""Line deduplication: remove repeated runs of consecutive lines, detected by winnowing line hashes.

In each sliding window of lines, the line with the smallest digest is selected as a fingerprint. Two copies of a
window-length run therefore share a fingerprint at the same offset, although a window of four selects only two in five
lines. Positions with a duplicate fingerprint are extended in both directions. There is no pairwise comparison: each
extended run is compared with its first occurrence, so a line found in every document costs no more than any other.

Winnowing does not guarantee detection of runs shorter than the window. A second pass finds those, searching only the
lines not covered by a long run. Lines are compared on 128 bits of their SHA-256; fingerprints only generate candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm.expressions import let, sanitized_text
from sparecast.llm.frames import (
    DOCUMENT_KEY,
    id_sort_key,
    join_document_results,
    keyed_texts,
    enable_skew_join,
    stored,
    with_text,
)
from sparecast.operators.keys import null_safe_join

FINGERPRINT_BYTES = 8
_DIGEST_BYTES = 16
_LINE_COLUMNS = ("digests", "numbers")
_WHITESPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, close_gaps: bool = False, window: int = 4
) -> DataFrame:
    """Remove every run of at least `min_lines` lines that also occurs earlier in the same or a previous document.

    Returns all rows and columns with `text` rewritten, and adds or replaces the counts `n_lines` and
    `n_lines_removed`. Lines are split on line feeds and trimmed for comparison. Blank lines neither count towards a
    run nor break it, and are removed if they fall inside a removed run. A text may end up empty. The winnowing `window`
    does not affect the result.

    With `min_lines=1`, only the first occurrence of each line is kept. Single-line runs contain no blank lines, so pass
    `close_gaps` to also remove the blank lines between two removed lines.

    Null or empty text has no lines and is left unchanged. Documents are ordered by id, nulls last, then by text hash.
    Rows with the same id and text are treated as one document and get the same result. Cost is linear in text length,
    and empty input returns no rows.
    """
    runs = repeated_runs(docs, min_lines, window)
    line_numbers = F.array_distinct(
        F.flatten(F.collect_list(F.sequence("first_line", "last_line")))
    )
    joined, result_column = join_document_results(
        docs,
        enable_skew_join(runs.groupBy(*DOCUMENT_KEY).agg(line_numbers.alias("lines"))),
        "left",
    )
    removed_lines = F.col(result_column)["lines"]
    text = sanitized_text()
    if close_gaps:
        removed_with_gaps = F.when(
            F.array_size(removed_lines) > 1, _with_blank_gaps(removed_lines, text)
        ).otherwise(removed_lines)
        joined = joined.withColumn(
            result_column, F.struct(removed_with_gaps.alias("lines"))
        )

    def rebuild_text(lines: Column) -> Column:
        retained_lines = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(retained_lines, lambda line_number: F.get(lines, line_number)),
            "\n",
        )

    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    counts = {
        "n_lines": F.when(text == "", 0).otherwise(newline_count + 1).cast("long"),
        "n_lines_removed": F.zeroifnull(F.array_size(removed_lines)).cast("long"),
    }
    cleaned_text = F.when(removed_lines.isNull(), F.col("text")).otherwise(
        let(F.split(text, "\n"), rebuild_text)
    )
    return with_text(joined.withColumns(counts), cleaned_text).drop(result_column)


def repeated_runs(docs: DataFrame, min_lines: int = 3, window: int = 4) -> DataFrame:
    """Return the zero-based `first_line` and `last_line` of each run of `min_lines` lines seen earlier. Runs may overlap."""
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    lines = stored(line_digests(docs), "line-digests")
    long_runs = find_duplicate_runs(lines, max(window, min_lines))
    runs = _sub_runs(long_runs, min_lines).drop("digests").distinct()
    if min_lines < window:
        runs = stored(runs, "repeated-runs")
        # A short run's first occurrence is never inside a duplicate long run, so it is still among the remaining runs.
        runs = runs.unionByName(
            _find_later_duplicates(_remaining_runs(lines, runs, min_lines))
            .drop("digests")
            .distinct()
        )
    return runs.selectExpr(
        *DOCUMENT_KEY,
        "numbers[0] AS first_line",
        "element_at(numbers, -1) AS last_line",
    )


def line_digests(docs: DataFrame) -> DataFrame:
    """Return the `digests` and zero-based line `numbers` of each row's non-blank lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_WHITESPACE))
        digest = F.unhex(F.substring(F.sha2(trimmed, 256), 1, 2 * _DIGEST_BYTES))
        return F.when(
            trimmed != "", F.struct(digest.alias("digest"), line_number.alias("number"))
        )

    non_blank_lines = F.array_compact(
        F.transform(F.split("text", "\n"), hash_line)
    ).alias("lines")
    hashed = keyed_texts(docs).select(*DOCUMENT_KEY, non_blank_lines)
    return hashed.selectExpr(
        *DOCUMENT_KEY, "lines.digest AS digests", "lines.number AS numbers"
    )


def line_fingerprints(lines: DataFrame, window: int) -> DataFrame:
    """Return each window's `smallest` digest from `line_digests`, with the surrounding run of lines and its `start`."""

    def find_min_position(start: Column) -> Column:
        digests = F.slice("digests", start, window)
        return (start + F.array_position(digests, F.array_min(digests)) - 1).cast("int")

    def with_context(position: Column) -> Column:
        start = F.greatest(position - window + 1, F.lit(1))
        return F.struct(
            F.element_at("digests", position).alias("smallest"),
            *_run(start, position + window - start),
        )

    min_positions = F.array_distinct(
        F.transform(_run_starts(window), find_min_position)
    )
    return _explode_runs(
        lines.filter(F.size("digests") >= window),
        F.transform(min_positions, with_context),
    )


def find_duplicate_runs(lines: DataFrame, window: int) -> DataFrame:
    """Use duplicate fingerprints to find the runs of `window` lines that also occur earlier. Runs may overlap."""
    fingerprint = F.substring("smallest", 1, FINGERPRINT_BYTES)
    positions = line_fingerprints(lines, window).withColumn("fingerprint", fingerprint)
    duplicate_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matched = positions.join(
        enable_skew_join(duplicate_fingerprints), "fingerprint", "left_semi"
    )
    # Generate a candidate run for every alignment of the window around the fingerprint.
    candidates = _sub_runs(matched, window, "smallest").filter(
        F.array_min("digests") == F.col("smallest")
    )
    return _find_later_duplicates(candidates.drop("smallest"))


def match_originals(cleaned: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the `original_hash` of each cleaned document that differs from its original by removed lines.

    Originals are matched on id. Ids that are null or have several distinct original texts are not matched.
    """
    hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)).alias(
        "hashes"
    )
    cleaned_hashes, original_hashes = (
        keyed_texts(docs).select(*DOCUMENT_KEY, hashes) for docs in (cleaned, originals)
    )
    originals_by_id = original_hashes.groupBy("doc_id").agg(
        F.when(F.min("text_hash") == F.max("text_hash"), F.min("text_hash")).alias(
            "original_hash"
        ),
        F.first("hashes").alias("original_lines"),
    )
    changed = cleaned_hashes.join(enable_skew_join(originals_by_id), "doc_id").filter(
        "text_hash != original_hash"
    )
    return changed.filter(
        F.size(F.array_except("hashes", "original_lines")) == 0
    ).select(*DOCUMENT_KEY, "original_hash")


def _run_starts(length: int) -> Column:
    return F.sequence(F.lit(1), F.size("numbers") - length + 1)


def _run(
    start: Column, length: Column | int, skipped: Column | int = 0
) -> list[Column]:
    """Return the columns for the run at `start` in a row's line arrays. `skipped` is their offset in the document."""
    return [
        (start + skipped).alias("start"),
        *(F.slice(name, start, length).alias(name) for name in _LINE_COLUMNS),
    ]


def _explode_runs(docs: DataFrame, runs: Column) -> DataFrame:
    """Explode to one row per run. Runs are sliced first, or Spark would copy all the document's lines to each row."""
    # inline_outer stops Spark from evaluating the array a second time just to check whether it is empty.
    return docs.select(*DOCUMENT_KEY, F.inline_outer(runs)).filter("start IS NOT NULL")


def _sub_runs(runs: DataFrame, length: int, *keep: str) -> DataFrame:
    """Return every sub-run of `length` lines within `runs`."""
    shifted = runs.withColumn("shift", F.explode(_run_starts(length)))
    return shifted.select(
        *DOCUMENT_KEY, *keep, *_run(F.col("shift"), length, skipped=F.col("start") - 1)
    )


def _remaining_runs(lines: DataFrame, known_runs: DataFrame, length: int) -> DataFrame:
    """Return all runs of `length` lines that are not in `known_runs`."""
    known_starts = known_runs.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list("start").alias("taken")
    )
    joined = null_safe_join(
        lines.filter(F.size("numbers") >= length),
        enable_skew_join(known_starts),
        DOCUMENT_KEY,
        "left",
    )
    starts = F.array_except(_run_starts(length), F.coalesce("taken", F.array()))
    return _explode_runs(
        joined, F.transform(starts, lambda start: F.struct(*_run(start, length)))
    )


def _find_later_duplicates(runs: DataFrame) -> DataFrame:
    """Return the runs that have the same digests as an earlier run."""
    keyed = stored(runs.withColumn("key", F.xxhash64("digests")), "line-runs")
    join_keys = ["key", "digests"]
    sort_key = id_sort_key(*DOCUMENT_KEY, "start")
    first_occurrences = keyed.groupBy(*join_keys).agg(
        F.min(sort_key).alias("earliest"), F.count("*").alias("copies")
    )
    duplicates = keyed.join(
        enable_skew_join(first_occurrences.filter("copies > 1")), join_keys
    ).filter(sort_key > F.col("earliest"))
    return duplicates.select(*runs.columns)


def _with_blank_gaps(removed_lines: Column, text: Column) -> Column:
    """Extend the removed line numbers to cover any entirely blank gap between two removed lines."""

    def fill_gaps(inputs: Column) -> Column:
        line_numbers = inputs["numbers"]
        lines = inputs["lines"]

        def extend_over_gap(line_number: Column, index: Column) -> Column:
            gap_size = F.zeroifnull(F.get(line_numbers, index + 1) - line_number - 1)
            is_blank = F.forall(
                F.slice(lines, line_number + 2, gap_size),
                lambda line: F.btrim(line, F.lit(_WHITESPACE)) == "",
            )
            return F.sequence(
                line_number,
                F.when(is_blank, line_number + gap_size).otherwise(line_number),
            )

        return F.flatten(F.transform(line_numbers, extend_over_gap))

    return let(
        F.struct(
            F.sort_array(removed_lines).alias("numbers"),
            F.split(text, "\n").alias("lines"),
        ),
        fill_gaps,
    )
