"""Corpus pipeline: language identification, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory. Intermediate results are
checkpointed as Parquet in shared storage, so losing an executor recomputes at most part of one stage.
All stages process texts without truncation and return empty output for empty input. All except the last preserve the
input columns, regardless of their names.

    spark-submit corpus_pipeline.py /data/tables /data/training-order
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.llm.contamination import drop_contaminated
from sparecast.llm.curriculum import explode_in_training_order
from sparecast.llm.frames import stored, with_text
from sparecast.llm.language import filter_by_language_score
from sparecast.llm.lines import remove_repeated_lines, match_originals
from sparecast.llm.queries import corpus_language_model, corpus_schedule, read_table
from sparecast.llm.simhash import drop_near_duplicates, compute_fingerprints
from sparecast.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or a low score for every known language.

    The model is trained on the input's `lang` column, which is left unchanged. If no document is labelled, all are
    dropped. Texts are scored without truncation. Duplicate rows each count in training and are kept or dropped together.
    A tie between two languages scores at most 0.5. Other columns may be null or have any name. Empty input returns
    empty output.
    """
    return filter_by_language_score(docs, corpus_language_model(docs), min_score=0.5)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line, and drop documents that become blank as a result.

    Null and empty texts pass through. Occurrences are ordered by document id (nulls last), then by text hash. Duplicate
    rows are cleaned identically and deduplicated by the next stage. Lines repeated within a document are also removed,
    regardless of its length. Other columns except `n_chars` are unchanged and may have any name. Empty input returns
    empty output.
    """
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    cleaned_df = remove_repeated_lines(packed_df, min_lines=1, close_gaps=True)
    filtered_df = cleaned_df.filter(
        (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    unpacked_df = filtered_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
    return with_text(unpacked_df, F.col("text"))


def deduplicate_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster.

    Line deduplication reduces a near-duplicate to its edited lines, which no longer match any other document. If a
    document equals the input text with the same id minus some lines, it is therefore also clustered by that original text.

    Null, empty and blank texts form one cluster. Duplicate rows are reduced to one, null ids sort last, and ties on id
    are broken by text hash. Fingerprints use all shingles, regardless of text length. Other columns may be null or have
    any name. Empty input returns empty output.
    """
    originals_df = read_table(spark, sf_dir, "documents")
    fingerprints_df = (
        compute_fingerprints(originals_df, shingle_words=4)
        .withColumnRenamed("text_hash", "original_hash")
        .distinct()
    )
    matched_df = (
        match_originals(docs, originals_df)
        .distinct()
        .join(fingerprints_df, ["doc_id", "original_hash"])
        .drop("original_hash")
    )
    return drop_near_duplicates(
        docs, shingle_words=4, max_distance=4, former_prints=matched_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts pass through, and long texts are not truncated. Each row is evaluated on its own text, so
    duplicates are kept or dropped together. Other columns may be null or have any name. Empty input returns empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, with one row for each time the source mix samples them.

    Adds `size`, `source_size`, `target`, `taken`, `epoch` and `position`, overwriting any existing columns with those
    names. A `positions` column is dropped; all others are unchanged. Documents with null text or no words are never
    sampled, and long documents are never split. A null source is treated as its own source. Duplicate rows are scheduled
    separately, and ties on position are broken by source and id. Empty input returns empty output.
    """
    return explode_in_training_order(corpus_schedule(docs))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder; its Parquet files, by name, hold the training order",
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.inputs).write.parquet(options.output)


if __name__ == "__main__":
    main()
