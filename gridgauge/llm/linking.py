"""Cluster near-duplicate texts from LSH keys without enumerating every pair in a bucket.

Texts that share a key form a candidate group (`cell`), identified by the bucket's minimum member,
so the many buckets shared by a few near-duplicates collapse into one cell. A task verifies each
cell and emits a spanning forest.

Oversized buckets are handled without loss of recall. Their distinct texts go through an exact
prefix filter on their rarest shingles, which prunes texts that only share boilerplate. Buckets that
are still oversized form a *family*. Each family is split into tiles, and each tile is verified
together with the family's representative (its most typical member). Members that remain unattached
to the representative are then compared against every tile.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from gridgauge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    segment_sums,
)
from gridgauge.llm.blocks import Arrays, BlockPartitioner, GlobalKeyStats
from gridgauge.llm.components import connected_components
from gridgauge.llm.similarity import ShingleBatch, SimilarityThresholds
from gridgauge.llm.storage import stored
from gridgauge.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    iter_rows,
    total_bytes,
)

# Returns the bucket keys for a batch of texts, and each text's offsets into them.
SketchFunction = Callable[[ShingleBatch], tuple[np.ndarray, np.ndarray]]


def _compute_node_ids(texts: pa.Array) -> pa.Array:
    """Hash each text to a 128-bit node id, so identical texts map to the same graph node."""
    return pa.array(
        map(xxhash.xxh3_128_digest, texts.cast(pa.binary()).to_pylist()), pa.binary()
    )


def _truncate_node_ids(node_ids: pa.Array) -> np.ndarray:
    return np.frombuffer(node_ids.buffers()[2], np.int64, 2 * len(node_ids))[::2]


def _filter_lists(
    values: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return to_list_array(values[mask], lengths_to_offsets(mask)[offsets])


class _PrefixFilter:
    """The rarest shingles of each text in a block, and a `rank` that is lowest for typical texts."""

    def __init__(
        self, block: Arrays, frequencies: Arrays, similarity: SimilarityThresholds
    ):
        shingles, offsets = _distinct_shingles(block, similarity)
        counts = GlobalKeyStats(frequencies, shingles).counts
        self.sizes = np.diff(offsets)
        rarest_first = np.lexsort([counts, offsets_to_parent_indices(offsets)])
        lengths = np.array(
            [similarity.prefix_length(size) for size in self.sizes.tolist()]
        )
        prefix = rarest_first[ranges(offsets[:-1], lengths)]

        mean_log_freq = (
            np.add.reduceat(np.log2(counts[prefix]), lengths_to_offsets(lengths)[:-1])
            / lengths
        )
        tie_breaker = _truncate_node_ids(block["node"]) & ((1 << 50) - 1)
        self.ranks = -(mean_log_freq * 64).astype(np.int64) << 50 | tie_breaker

        is_shared = counts[prefix] > 1
        self.keys = shingles[prefix[is_shared]]
        self.bounds = lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)]
        self.n_beyond = self.sizes - lengths


def _distinct_shingles(
    block: Arrays, similarity: SimilarityThresholds
) -> tuple[np.ndarray, np.ndarray]:
    shingle_sets = [
        text.shingles for text in ShingleBatch(block["text"], similarity.shingle_words)
    ]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


@dataclass(frozen=True)
class NearDuplicateLinker:
    """Clusters near-duplicate texts. The bucket and tile sizes only affect how work is partitioned."""

    sketch: SketchFunction
    similarity: SimilarityThresholds
    largest_plain_bucket: int = 48
    tile_size: int = 256

    def classes(
        self, df: DataFrame, n_bytes: int, weight: Column | int = 1
    ) -> DataFrame:
        """Replace `text` with `first` (the minimum `row_key` in the row's cluster) and `class_size`.

        `n_bytes` is the approximate total text size. Each row adds `weight` to its cluster's size.
        """
        weight = lit(weight).cast("long")
        passthrough_cols = [name for name in df.columns if name != "text"]
        bucketed_df = stored(self._placed_by_sketch(df, n_bytes), "placed")
        candidates_df = bucketed_df.where(col("node").isNotNull()).select(
            *passthrough_cols, "node"
        )
        clustered_df = candidates_df.join(
            connected_components(self._links(bucketed_df)), "node", "left"
        )
        clustered_df = stored(
            clustered_df.select(
                *passthrough_cols, coalesce("root", "node").alias("root")
            ),
            "rooted",
        )
        agg_exprs = F.min("row_key").alias("first"), F.sum(weight).alias("class_size")
        cluster_stats_df = stored(
            clustered_df.groupBy("root").agg(*agg_exprs), "classes"
        )
        singletons_df = bucketed_df.where(col("node").isNull()).select(
            *passthrough_cols, col("row_key").alias("first"), weight.alias("class_size")
        )
        return (
            clustered_df.join(cluster_stats_df, "root")
            .drop("root")
            .unionByName(singletons_df)
        )

    def _placed_by_sketch(self, df: DataFrame, n_bytes: int) -> DataFrame:
        """Assign node ids and cells by LSH key, and flag rows in oversized buckets as `crowded`.

        Rows with no key collision get a null `node` and `text`.
        """

        def compute_sketch(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
            return self.sketch(
                ShingleBatch(block["text"], self.similarity.shingle_words)
            )

        def get_keys_and_node_ids(block: Arrays) -> tuple:
            keys, offsets = compute_sketch(block)
            return (
                keys,
                _truncate_node_ids(_compute_node_ids(block["text"]))[
                    offsets_to_parent_indices(offsets)
                ],
            )

        def assign_buckets(block: Arrays, key_stats: Arrays) -> Columns:
            keys, offsets = compute_sketch(block)
            buckets = GlobalKeyStats(key_stats, keys)
            is_shared = buckets.counts > 1
            is_oversized = buckets.counts > self.largest_plain_bucket
            has_collision = segment_sums(is_shared, offsets) > 0
            return {
                **block,
                "node": pc.if_else(
                    has_collision, _compute_node_ids(block["text"]), None
                ),
                "text": pc.if_else(has_collision, block["text"], None),
                "cells": _filter_lists(
                    buckets.least, is_shared & ~is_oversized, offsets
                ),
                "crowded": segment_sums(is_oversized, offsets) > 0,
            }

        partitioner = BlockPartitioner(df, n_bytes)
        input_schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        schema = f"{input_schema}, node binary, cells array<long>, crowded boolean"
        return partitioner.map(
            assign_buckets, schema, partitioner.census(get_keys_and_node_ids)
        )

    def _placed_by_prefix(self, texts_df: DataFrame, n_bytes: int) -> DataFrame:
        """Assign distinct texts to cells and families, keyed by their rarest shingles."""

        def get_shingles(block: Arrays) -> tuple:
            return _distinct_shingles(block, self.similarity)[0], None

        def get_keys_and_ranks(block: Arrays, frequencies: Arrays) -> tuple:
            prefixes = _PrefixFilter(block, frequencies, self.similarity)
            return (
                prefixes.keys,
                prefixes.ranks[offsets_to_parent_indices(prefixes.bounds)],
            )

        def assign_buckets(
            block: Arrays, frequencies: Arrays, key_stats: Arrays
        ) -> Columns:
            prefixes = _PrefixFilter(block, frequencies, self.similarity)
            buckets = GlobalKeyStats(key_stats, prefixes.keys)
            offsets = prefixes.bounds
            is_oversized = buckets.counts > self.largest_plain_bucket
            return {
                **block,
                "rank": prefixes.ranks,
                "size": prefixes.sizes,
                "n_common": prefixes.n_beyond
                + _count_from_first_flag(is_oversized, offsets),
                "cells": _filter_lists(
                    buckets.least, (buckets.counts > 1) & ~is_oversized, offsets
                ),
                "families": _filter_lists(buckets.least, is_oversized, offsets),
                "bucket_sizes": _filter_lists(buckets.counts, is_oversized, offsets),
            }

        partitioner = BlockPartitioner(texts_df, n_bytes)
        frequencies = partitioner.census(get_shingles)
        schema = (
            "node binary, text string, rank long, size long, n_common long, cells array<long>, "
            "families array<long>, bucket_sizes array<long>"
        )
        return partitioner.map(
            assign_buckets,
            schema,
            frequencies,
            partitioner.census(get_keys_and_ranks, frequencies),
        )

    def _links(self, bucketed_df: DataFrame) -> DataFrame:
        oversized_df = bucketed_df.where("crowded").select("node", "text")
        if not (n_bytes := total_bytes(oversized_df)):
            return self._verified(_assign_cells(bucketed_df))
        rebucketed_df = stored(
            self._placed_by_prefix(oversized_df.dropDuplicates(["node"]), n_bytes),
            "crowded",
        )
        family_edges_df, tile_pairs_df = self._families(rebucketed_df)
        cells_df = _assign_cells(
            bucketed_df.unionByName(rebucketed_df, allowMissingColumns=True)
        )
        return family_edges_df.unionByName(
            self._verified(cells_df.union(tile_pairs_df[cells_df.columns]))
        )

    def _families(self, bucketed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each family's within-tile edges, and the tile pairs to check for unattached members."""
        family_id = col("cell")
        is_attached = col("attached")
        members_df = bucketed_df.withColumn("cell", explode(array_distinct("families")))

        # The representative is in all of its family's buckets, so it has the highest tile count.
        family_bucket_sizes = F.filter(
            "bucket_sizes", lambda _, i: col("families")[i] == family_id
        )
        n_tiles = self._n_tiles(array_max(family_bucket_sizes))
        is_representative = col("rank") == family_id
        tiles = when(is_representative, _index_sequence(n_tiles)).otherwise(
            array(_node_hash_bucket(n_tiles))
        )
        tiled_df = members_df.withColumn("tile", explode(tiles)).withColumn(
            "attached", is_representative
        )
        family_edges_df = stored(
            self._verified(tiled_df, trust_attached=False), "families"
        )

        status_df = family_edges_df.groupBy("cell", "node").agg(
            F.max("attached").alias("attached")
        )
        flagged_df = members_df.join(status_df, ["cell", "node"])
        flagged_df = stored(
            flagged_df.select(*status_df.columns, "text", "size", "n_common"), "members"
        )
        family_stats_df = flagged_df.groupBy("cell").agg(
            self._n_tiles(count_if(~is_attached)).alias("n_stray_tiles"),
            self._n_tiles(count_if(is_attached)).alias("n_other_tiles"),
            F.min("size").alias("least_size"),
        )
        n_unattached = col("n_stray_tiles")
        n_attached = col("n_other_tiles")
        # Texts that share a rarer shingle are compared in its cell, so only frequent shingles count here.
        can_match = col("n_common") >= self.similarity.overlap_needed(
            col("size"), col("least_size")
        )
        candidates_df = flagged_df.join(
            stored(family_stats_df.where(n_unattached > 0), "shapes"), "cell"
        ).where(can_match)
        tile_id = when(
            is_attached, n_unattached + _node_hash_bucket(n_attached)
        ).otherwise(_node_hash_bucket(n_unattached))
        partner_id = explode(
            _index_sequence(
                when(is_attached, n_unattached).otherwise(n_unattached + n_attached)
            )
        )
        pair_id = shiftleft(least(tile_id, "partner"), 32) + greatest(
            tile_id, "partner"
        )
        tile_pairs_df = candidates_df.withColumn("partner", partner_id).withColumn(
            "tile", pair_id
        )
        return family_edges_df, tile_pairs_df

    def _n_tiles(self, n_members: Column) -> Column:
        return ceil(n_members / self.tile_size)

    def _verified(
        self, members_df: DataFrame, trust_attached: bool = True
    ) -> DataFrame:
        """Link similar texts within each `cell` and `tile`; `other` is the component's minimum `node`.

        With `trust_attached`, `attached` members are assumed to be connected and only new edges are
        returned. Otherwise every member is returned, with `attached` indicating whether it is
        connected to the first attached member.
        """

        def iter_shingled_rows(batches: Batches) -> Iterator[tuple]:
            for chunk in iter_chunks(batches):
                texts = ShingleBatch(chunk["text"], self.similarity.shingle_words)
                for row, text in zip(
                    iter_rows([chunk], "cell", "tile", "node", "attached"), texts
                ):
                    yield *row, text

        def iter_edges(batches: Batches) -> Iterator[tuple]:
            for (cell, _), rows in groupby(
                iter_shingled_rows(batches), itemgetter(0, 1)
            ):
                _, _, nodes, attached, texts = zip(
                    *{row[2]: row for row in rows}.values()
                )
                n_connected = sum(attached) if trust_attached else 0
                for component in self.similarity.groups(texts, n_connected):
                    nodes_to_link = [
                        nodes[i] for i in component if i == 0 or i >= n_connected
                    ]
                    if len(nodes_to_link) > 1 or not trust_attached:
                        min_node, is_attached = (
                            min(nodes_to_link),
                            component[0] == 0 and attached[0],
                        )
                        yield from (
                            (cell, node, min_node, is_attached)
                            for node in nodes_to_link
                        )

        def verify_partition(batches: Batches) -> Iterator[Columns]:
            for edge_batch in batched(iter_edges(batches), 10_000):
                yield dict(zip(("cell", "node", "other", "attached"), zip(*edge_batch)))

        sorted_df = (
            members_df.select("cell", "tile", "node", "attached", "text")
            .repartition("cell", "tile")
            .sortWithinPartitions("cell", "tile", desc("attached"), "node")
        )
        schema = "cell long, node binary, other binary, attached boolean"
        return map_batches(sorted_df, verify_partition, schema)


def _assign_cells(bucketed_df: DataFrame) -> DataFrame:
    """Explode rows by cell. Each cell is a single tile, with id -1 to avoid family tile ids."""
    cell = explode(array_distinct("cells")).alias("cell")
    members_df = bucketed_df.select("node", "text", cell)
    return members_df.withColumns({"tile": lit(-1), "attached": lit(False)})


def _count_from_first_flag(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the elements of each list from its first flagged element to the end."""
    cumulative = lengths_to_offsets(flags)
    return segment_sums(
        cumulative[1:] > cumulative[offsets[:-1]][offsets_to_parent_indices(offsets)],
        offsets,
    )


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _node_hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("node"), n_buckets)
