"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source), `pages` (page_id, url, html), `benchmark` (item_id,
text) and `embeddings` (vec_id, embedding, label). Each query processes its entire table. Most return one row per
document or page, with counts and digests instead of full text, so that runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.llm.contamination import find_contamination
from sparecast.llm.curriculum import (
    explode_in_training_order,
    assign_schedules_round_robin,
    schedule_documents,
)
from sparecast.llm.exact import ExactDeduplicator
from sparecast.llm.fill_in_middle import fill_in_middle, restored_text
from sparecast.llm.hard_negatives import mine_hard_negatives
from sparecast.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from sparecast.llm.lines import remove_repeated_lines
from sparecast.llm.main_text import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from sparecast.llm.personal_data import find_personal_data
from sparecast.llm.secret_scan import RULES, find_secrets
from sparecast.llm.simhash import near_duplicate_groups
from sparecast.llm.substrings import remove_repeated_substrings
from sparecast.llm.warc import normalize_archives, read_archives, write_archives
from sparecast.sizing import ensure_min_parallelism
from sparecast.sources.scratch import new_scratch_path

# Weights at the start, middle and end of training. Their means are 3 (decaying), 1 (rising) and 2 (peaking midway).
CURRICULUM = ((4.5, 3.0, 1.5), (0.5, 1.0, 1.5), (1.0, 3.0, 1.0))
# PII types that get their own count column.
COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language model training. Null if `doc_id` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def corpus_language_model(docs_df: DataFrame) -> LanguageModel:
    """Train a language model on the corpus labels, excluding held-out documents and those with a null id."""
    return train_language_model(docs_df.filter(~is_held_out()))


def corpus_schedule(docs_df: DataFrame) -> DataFrame:
    """Schedule a training mix 1.5 times the corpus size using `CURRICULUM`, with at most two epochs per document."""
    return schedule_documents(
        docs_df,
        assign_schedules_round_robin(docs_df, CURRICULUM),
        volume=1.5,
        max_epochs=2,
    )


def corpus_triplets(embeddings_df: DataFrame) -> DataFrame:
    """Mine hard negatives with 50% to 95% of a positive's score, for anchors whose id is divisible by 50."""
    is_anchor = F.col("vec_id") % 50 == 0
    return mine_hard_negatives(
        embeddings_df,
        is_anchor,
        positives=5,
        negatives=3,
        window_percent=(50, 95),
        scale=256,
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines, and the blank lines between them, from each document."""
    deduplicated_df = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), min_lines=1, close_gaps=True
    )
    return deduplicated_df.select("doc_id", "n_lines", "n_lines_removed", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarize the matching items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to whole-file gzip archives, normalize them, and read every record back through the indexes."""
    archive_dir = new_scratch_path(spark, "archives")
    normalize_archives(
        write_archives(read_table(spark, data_dir, "pages"), f"{archive_dir}/whole"),
        f"{archive_dir}/indexed",
    )
    records_df = read_archives(spark, f"{archive_dir}/indexed")
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on up to 5,000 pages that have an `article` element."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        ensure_min_parallelism(pages_df),
        fit_token_weights(label_by_markup(pages_df, max_pages=5000)),
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether the document was held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        ensure_min_parallelism(docs_df), corpus_language_model(docs_df)
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents through a new deduplicator and report which copy of each is retained."""
    deduplicator = ExactDeduplicator(
        spark, f"{data_dir}/documents.parquet", new_scratch_path(spark, "exact-dedup")
    )
    deduplicator.catch_up()
    return deduplicator.groups().drop("locator")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document, and summarize each result."""
    deduplicated_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, ordered by its first-epoch `position`."""
    training_order_df = explode_in_training_order(
        corpus_schedule(read_table(spark, data_dir, "documents")), keep_unread=True
    )
    first_epoch_df = training_order_df.filter(F.zeroifnull("epoch") == 0)
    return first_epoch_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its connected component at Hamming distance <= 4."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's spans of personal data as `kind:start:end`, with counts and a digest of the `COUNTED_KINDS`."""
    return _summarize_spans(
        find_personal_data(
            ensure_min_parallelism(read_table(spark, data_dir, "documents"))
        ),
        COUNTED_PII_TYPES,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest for those in a known format."""
    spans_df = find_secrets(
        ensure_min_parallelism(read_table(spark, data_dir, "documents"))
    )
    return _summarize_spans(spans_df, [rule.kind for rule in RULES])


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    docs_df = ensure_min_parallelism(read_table(spark, data_dir, "documents"))
    return fill_in_middle(docs_df, rate_percent=90, spm_percent=20, seed=1).select(
        "doc_id",
        F.col("n_code_points").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"),
    )


def training_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, mine three hard negatives for each of its five nearest same-label neighbours."""
    return corpus_triplets(read_table(spark, data_dir, "embeddings"))


def _summarize_spans(spans_df: DataFrame, counted_kinds: Sequence[str]) -> DataFrame:
    """Serialize each row's `spans`, adding a count for each of `counted_kinds` and a single digest of their spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in counted_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*counted_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


ALL_QUERIES = (
    warc_round_trip,
    page_main_text,
    language_id,
    exact_dedup,
    line_dedup,
    substring_dedup,
    simhash_groups,
    benchmark_contamination,
    personal_data_spans,
    secret_spans,
    curriculum_mix,
    infill_texts,
    training_triplets,
)
