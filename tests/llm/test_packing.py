from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from contractflow.llm import queries
from contractflow.llm.packing import PackingRules, BinPool, pack
from contractflow.runtime import create_local_df
from tests.llm.corpora import to_row_counter

SIZED_DOCS_SCHEMA = "doc_id long, source string, length long, cluster long"


def pack_docs(docs, rules):
    return pack(docs, F.col("length"), F.col("cluster"), rules)


def assert_valid_bins(rows, rules):
    """Assert that every bin satisfies the packing rules and return the overall fill ratio."""
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.bin_offset):
        assert (
            row.bin_offset
            == sum(other.length for other in bins[row.bin_id])
            <= rules.capacity - row.length
        )
        bins[row.bin_id].append(row)
    for chunks in bins.values():
        sources, clusters = {row.source for row in chunks}, [
            row.cluster for row in chunks if row.cluster is not None
        ]
        assert len(sources) <= rules.max_sources and len(clusters) == len(set(clusters))
        assert not any(set(pair) <= sources for pair in rules.apart)
    return sum(row.length for row in rows) / len(bins) / rules.capacity


@pytest.mark.parametrize("seed", range(5))
def test_place_selects_best_fit_compatible_bin(seed):
    rng = random.Random(seed)
    pool = BinPool(50, 2)
    bins = defaultdict(list)
    for _ in range(400):
        length, source, cluster = (
            rng.randint(1, 30),
            rng.randrange(5),
            rng.randrange(12),
        )
        remaining_by_bin = {
            bin_id: 50 - sum(chunk[0] for chunk in chunks)
            for bin_id, chunks in bins.items()
        }
        candidates = [
            (remaining_by_bin[bin_id], bin_id)
            for bin_id, chunks in bins.items()
            if remaining_by_bin[bin_id] >= length
            and all(
                chunk[2] != cluster and {chunk[1], source} != {0, 1} for chunk in chunks
            )
            and len({source, *(chunk[1] for chunk in chunks)}) <= 2
        ]
        remaining, bin_id = min(candidates, default=(50, len(bins)))
        assert pool.place(
            length, 1 << source, 1 << cluster, {0: 2, 1: 1}.get(source, 0)
        ) == (bin_id, 50 - remaining)
        bins[bin_id].append((length, source, cluster))


def test_packing_is_dense_valid_and_independent_of_input_order(spark):
    rng = random.Random(0)
    rules = PackingRules(200, 2, [("a", "b"), ("c", "absent")], lot_size=1500)
    sources = [*"aaabcd", None]
    input_rows = [
        (n, rng.choice(sources), rng.randint(1, 260), rng.choice([0, None, n, n]))
        for n in range(4000)
    ]
    docs = create_local_df(spark, input_rows, SIZED_DOCS_SCHEMA)
    rows = pack_docs(docs, rules).collect()
    assert assert_valid_bins(rows, rules) > 0.97
    expected_chunks = Counter(
        (n, start, min(size - start, 200))
        for n, _, size, _ in input_rows
        for start in range(0, size, 200)
    )
    assert (
        Counter((row.doc_id, row.start, row.length) for row in rows) == expected_chunks
    )
    assert to_row_counter(pack_docs(docs.repartition(7), rules)) == Counter(
        map(tuple, rows)
    )


def test_handles_edge_case_rows(spark):
    input_rows = [
        (1, "a", None, 1),
        (2, "a", 0, 2),
        (3, "a", -5, 3),
        (None, None, 4, None),
        (5, "a", 3, 5),
        (5, "a", 3, 5),
    ]
    rows = to_row_counter(
        pack_docs(
            create_local_df(spark, input_rows, SIZED_DOCS_SCHEMA), PackingRules(10)
        ),
        "doc_id",
        "length",
        "bin_id",
        "bin_offset",
    )
    unassigned = [(n, 0, None, None) for n in (1, 2, 3)]
    assert rows == Counter([*unassigned, (5, 3, 0, 0), (5, 3, 1, 0), (None, 4, 0, 3)])
    assert not pack_docs(
        create_local_df(spark, [], SIZED_DOCS_SCHEMA), PackingRules()
    ).collect()


def test_query_packs_every_token(spark, small_dir):
    rows = queries.packed_sequences(spark, small_dir).collect()
    assert assert_valid_bins(rows, PackingRules()) > 0.95
    token_counts = Counter()
    for row in rows:
        token_counts[row.doc_id] += row.length
    assert token_counts == dict(
        queries.piece_tokens(spark, small_dir)
        .selectExpr("doc_id", "n_tokens + 1")
        .collect()
    )
