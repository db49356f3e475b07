"""Small corpora for the tests. All their words, pages and personal data are made up."""

from __future__ import annotations

import html
import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an he ing wh ou".split(),
    "de": "sch ung ü ei ch keit ß pf".split(),
    "el": [*"αβγδεζηθ"],
}
# Names that the operators use for intermediate columns.
CLASHING_COLUMNS = (
    "block candidates chunk copy digest document finding Finding_ fingerprint first infill is_anchor locator lot "
    "payload plan point prediction rank root route row selected shard start stretch text_hash vector words _metadata"
).split() + ["a.b"]
# Names that the operators use for output columns.
RESULT_COLUMNS = (
    "component_id contaminated epoch lang_pred n_hit n_lines n_lines_removed position positions score size source_size "
    "spans taken target"
).split()

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
        "n_chars": pa.int64(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns named like the operators' intermediate columns."""
    extra_columns = (F.lit("extra").alias(name) for name in CLASHING_COLUMNS)
    return spark.createDataFrame(rows, schema).coalesce(3).select("*", *extra_columns)


def to_multiset(rows) -> Counter:
    """Count rows for order-independent comparison, converting lists to hashable tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table, fields in SCHEMAS.items():
            connection.execute(
                f"CREATE VIEW {table} AS SELECT {', '.join(fields)} FROM '{data_dir}/{table}.parquet'"
            )
        return connection.execute(sql).fetchall()


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to Parquet with the extra clashing columns. Omitted tables are written empty."""
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields | dict.fromkeys(CLASHING_COLUMNS, pa.string()))
        rows = [
            dict(zip(fields, row)) | dict.fromkeys(CLASHING_COLUMNS, "extra")
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            data_dir / f"{name}.parquet",
            row_group_size=20,
        )
    return str(data_dir)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate typical documents plus nulls, blanks, exact and near duplicates, duplicate ids and a very long text."""
    rng = random.Random(7)
    items = [
        (10, generate_text(rng, 30)),
        (9, generate_text(rng, 20, "de")),
        (3, "Tiny item, here!"),
        (4, None),
        (5, "..."),
    ]
    rows = []
    for doc_id in range(60):
        language = rng.choice(list(SYLLABLES))
        text = "\n".join(
            generate_text(rng, rng.randint(5, 60), language) for _ in range(6)
        )
        rows.append(
            (doc_id, text, language, rng.choice(["web", "web", "Books", "é", None]))
        )
    first_text, second_text = rows[0][1], rows[1][1]
    rows += [
        rows[2],
        (3, generate_text(rng, 50), "en", "web"),
        (-5, first_text, rows[0][2], "web"),
        (61, first_text.replace(" ", " \t "), None, "Books"),
        (62, second_text.replace("\n", " ") + " more", rows[1][2], "web"),
        (
            63,
            f"{generate_text(rng, 40)}\n{second_text}\n\n{generate_text(rng, 40)}",
            "en",
            "web",
        ),
        (64, None, None, None),
        (65, "", "en", "silent"),
        (66, " \n\t", "en", "web"),
        (67, "12 + 34 = 46", "en", "web"),
        (
            68,
            f"{generate_text(rng, 60)} {items[0][1].upper()} 😀 {items[1][1]}",
            "en",
            "web",
        ),
        (69, f"{generate_text(rng, 90)} tiny ITEM - here", "en", "web"),
        (
            70,
            f"😀 ann@example.org, 10.0.0.1; 4111 1111 1111 1111 or +1 (202) 555-0100 {generate_text(rng, 30)}",
            "en",
            "web",
        ),
        (71, "\n".join(generate_text(rng, 10) for _ in range(6000)), "en", "Books"),
        (2**62, generate_text(rng, 30, "de"), "de", "web"),
        (None, generate_text(rng, 30), "en", "web"),
        (None, rows[4][1], rows[4][2], "web"),
    ]
    pages = [
        (
            doc_id,
            f"https://example.org/{doc_id}",
            f"<nav><a>Home</a></nav><article><p>{html.escape(text)}</article>",
        )
        for doc_id, text, _, _ in rows
        if text
    ]
    pages += [
        (80, None, None),
        (81, "https://example.org/a b\r\nWARC-Type: x", ""),
        (82, "", "\r\n\r\n<!-- WARC/1.1"),
    ]
    documents = [(*row, len(row[1] or "")) for row in rows]
    return {
        "documents": documents,
        "pages": pages,
        "benchmark": items,
        "embeddings": generate_edge_case_embeddings(),
    }


def generate_edge_case_embeddings() -> list[tuple]:
    """Generate quantized vectors with many ties, plus invalid, duplicate, short, long and large-magnitude ones."""
    rng = random.Random(8)
    rows = [
        (vec_id, [rng.randint(-4, 4) / 8 for _ in range(3)], rng.randrange(3))
        for vec_id in range(-100, 400)
    ]
    invalid = [
        ([1.0, None], 0),
        ([float("nan")], 1),
        ([1.0, float("-inf")], 2),
        (None, 0),
        ([1.0], None),
    ]
    edge_cases = [
        ([], 0),
        ([0.5], 1),
        ([0.25] * 3000, 2),
        ([-0.001, 0.001, 0], 0),
        ([1.0, 1.0], 77),
    ]
    large_magnitude = [([4e6 - 9e4 * i, 1 + i / 256], i % 2) for i in range(8)]
    rows += [
        (50 * i, *row)
        for i, row in enumerate(invalid + edge_cases + large_magnitude, 10)
    ]
    return [*rows, rows[0], rows[1], (None, [1.0, 1.0, 1.0], 0)]
