"""Test that partitions stay balanced under skew from duplicate rows, a hot key or a few long texts."""

import pytest
from pyspark.sql import functions as F

from gridgauge.llm.blocks import BlockPartitioner
from gridgauge.llm.id_ranges import range_partition_and_sort
from gridgauge.llm.order_minhash import near_copies
from gridgauge.llm.paragraph_dedup import remove_repeats
from gridgauge.llm.suffix_dedup import remove_repeated_bytes
from gridgauge.llm.tasks import text_bytes

# SQL expressions that derive (doc_id, text) from the id of each of the 6,000 generated rows.
SKEW_SCENARIOS = {
    "repeated_row": (
        "IF(id % 3 = 0, NULL, id)",
        "sha2(string(IF(id % 3 = 0, 0, id)), 256)",
    ),
    "repeated_id": ("IF(id % 2 = 0, 77, id)", "sha2(string(id), 256)"),
    "long_texts": ("id", "repeat(sha2(string(id), 256), IF(id < 100, 200, 1))"),
}


def make_skewed_df(spark, scenario: str):
    return (
        spark.range(6000, numPartitions=16)
        .selectExpr(*SKEW_SCENARIOS[scenario])
        .toDF("doc_id", "text")
    )


@pytest.mark.parametrize("shape", SKEW_SCENARIOS)
def test_range_partitions_are_sorted_and_balanced_by_text_size(spark, shape):
    partitioned_df = range_partition_and_sort(
        make_skewed_df(spark, shape), least_bytes=1000
    )
    doc_ids = [row.doc_id for row in partitioned_df.collect()]
    assert len(doc_ids) == 6000 and doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    sizes = [
        row[1]
        for row in partitioned_df.groupBy("range").agg(F.sum(text_bytes())).collect()
    ]
    assert len(sizes) == 4 and max(sizes) < 0.3 * sum(sizes)


@pytest.mark.parametrize(
    "operator", [near_copies, remove_repeats, remove_repeated_bytes]
)
def test_identical_rows_are_deduplicated_before_block_partitioning(
    spark, monkeypatch, operator
):
    input_counts = []
    original_init = BlockPartitioner.__init__

    def spy_init(partitioner, rows, n_bytes):
        input_counts.append(rows.count())
        original_init(partitioner, rows, n_bytes)

    monkeypatch.setattr(BlockPartitioner, "__init__", spy_init)
    actual = operator(make_skewed_df(spark, "repeated_row")).collect()
    assert set(input_counts) == {4001}
    duplicates = [row for row in actual if row.doc_id is None]
    assert len(actual) == 6000 and duplicates == duplicates[:1] * 2000
