from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from contractflow.llm import queries
from contractflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_docs,
    read_stored_docs,
    to_row_counter,
)


def assert_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = [
        sorted(slot for shard, slot in assignments if shard == shard_id)
        for shard_id in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(assignments)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


@pytest.fixture
def mixture(spark):
    """Return a skewed DataFrame where one source has half of the rows and 200 sources have one row each."""
    source_expr = "CASE WHEN id < 1500 THEN 'hot' WHEN id < 2500 THEN 'warm' WHEN id >= 2803 THEN concat('rare', id) END"
    return spark.range(3003).selectExpr("id AS doc_id", f"{source_expr} AS source")


def test_shards_and_their_prefixes_preserve_source_distribution(mixture):
    rows = assign_shards(mixture, 7).collect()
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 7)
    for shard in range(7):
        source_counts = Counter(
            (row.source or "")[:4] for row in rows if row.shard == shard
        )
        for source, size in (("hot", 1500), ("warm", 1000), ("", 303)):
            assert source_counts[source] == pytest.approx(
                (429 - source_counts["rare"]) * size / 2803, abs=2
            )
        assert 12 < source_counts["rare"] < 48
        assert (
            40
            < sum(
                row.source == "hot"
                for row in rows
                if row.shard == shard and row.slot < 100
            )
            < 60
        )


def test_assignment_depends_on_seed_but_not_partitioning(mixture):
    baseline = to_row_counter(assign_shards(mixture, 4))
    assert to_row_counter(assign_shards(mixture.repartition(5), 4)) == baseline
    assert len(to_row_counter(assign_shards(mixture, 4, seed=1)) & baseline) < 30


@pytest.mark.parametrize("rows", [0, 2, len(make_edge_case_docs())])
def test_preserves_columns_for_edge_case_rows(spark, rows):
    docs = make_docs_df(spark, make_edge_case_docs()[:rows])
    sharded = to_row_counter(assign_shards(docs.selectExpr("*", "'old' AS shard"), 5))
    assert Counter(row[:-2] for row in sharded.elements()) == to_row_counter(docs)
    assert_balanced_and_contiguous([row[-2:] for row in sharded.elements()], 5)


def test_shard_files_are_sorted_by_slot(mixture, tmp_path):
    write_shards(mixture, str(tmp_path / "shards"), 3)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(1001))


def test_query_reports_size_and_checksum_per_document(spark, small_dir):
    rows = queries.mixture_shards(spark, small_dir).collect()
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in read_stored_docs(small_dir)
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 8)
