"""Tests for global key counts across blocks, with direct and relayed shuffles."""

from collections import Counter

import pytest

from gridgauge.llm import blocks
from gridgauge.llm.blocks import BlockPartitioner, GlobalKeyStats
from gridgauge.llm.hashing import mix_hash


@pytest.mark.parametrize("most_direct", [1_000, 3], ids=["direct", "relayed"])
def test_counts_all_keys_and_sends_hot_key_once_per_block(
    spark, monkeypatch, most_direct
):
    monkeypatch.setattr(blocks, "MOST_BLOCKS_WITHOUT_RELAYS", most_direct)
    df = spark.range(3_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 1700) AS word")
    partitioner = BlockPartitioner(df, n_bytes=27 * blocks.BLOCK_BYTES)

    def hash_keys(block):
        return mix_hash(block["word"].to_numpy())

    def add_key_stats(block, block_stats):
        key_stats = GlobalKeyStats(block_stats, hash_keys(block))
        return {**block, "n": key_stats.counts, "least": key_stats.least}

    global_stats = partitioner.census(
        lambda block: (hash_keys(block), block["id"].to_numpy())
    )
    actual = partitioner.map(
        add_key_stats, "id long, word long, n long, least long", global_stats
    ).collect()
    counts = Counter(row.word for row in actual)
    min_id_by_word = {row.word: row.id for row in sorted(actual, reverse=True)}
    assert len(actual) == 3_000 and all(row.n == counts[row.word] for row in actual)
    assert all(row.least == min_id_by_word[row.word] for row in actual if row.n > 1)

    packed_batches = global_stats.parcels.toArrow()
    assert (
        global_stats.wrapping.unpacked(packed_batches)["count"].to_pylist().count(1_000)
        == 28
    )
    assert (len(packed_batches) <= 28 * 5) == (most_direct == 3)
