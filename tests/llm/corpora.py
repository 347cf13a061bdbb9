"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from contractflow.runtime import create_local_df

Doc = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "key",
    "count",
    "kept",
    "spans",
    "words",
    "bands",
    "size",
    "length",
    "score",
    "_part",
    "a.b",
)


def make_random_text(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary):x}{'é' * (rng.random() < 0.2)}"
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build documents with null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    long_text = make_random_text(900, 40_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        (9004, "x"),
        (9005, long_text),
        (9006, long_text + " and a little more"),
        *[(9007, make_random_text(901, 60))] * 3,
        (9008, make_random_text(902, 60)),
        (9008, make_random_text(903, 60)),
        (None, make_random_text(904, 60)),
        (9009, make_random_text(904, 60)),
        (None, make_random_text(905, 60)),
        (None, None),
        (-4, "\x00世界 \U0001f600 " * 30),
        (2**63 - 1, "a" * 500),
    ]


def make_docs_df(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Build a documents DataFrame with a nullable ``source`` column and extra columns with conflicting names."""
    extra_exprs = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    source_expr = "nullif(concat('src', pmod(doc_id, 4)), 'src3') AS source"
    return (
        create_local_df(spark, docs, "doc_id long, text string")
        .repartition(3)
        .selectExpr("*", source_expr, *extra_exprs)
    )


def read_stored_docs(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def to_row_counter(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def id_order(doc_id: int | None) -> float:
    return float("-inf") if doc_id is None else doc_id
