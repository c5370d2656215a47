"""Corpus-wide lookups over billions of keys, such as finding duplicate fingerprints.

Rows are shuffled once into blocks of a few megabytes. Each block pre-aggregates its keys and sends
one compressed payload per key range to the task that owns the range. Only relevant responses are
sent back. Even a hot key therefore reaches its owner just once per block, and no shuffle needs a
row per word or per window.

With a very large number of blocks, each payload would be nearly empty. Payloads are then addressed
to groups of blocks and forwarded by a relay in each group. This adds one more shuffle, again of a
small number of large rows.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridgauge.llm.arrays import run_offsets
from gridgauge.llm.hashing import range_partition_ids
from gridgauge.llm.storage import stored
from gridgauge.llm.tasks import Columns, make_batch_builder, add_package_to_worker_path
from gridgauge.session import get_shuffle_partitions

BLOCK_BYTES = 6 << 20
MOST_BLOCKS_WITHOUT_RELAYS = 8192

Arrays = dict[str, pa.Array]

_PAYLOAD_SCHEMA = "block int, parcel binary"


def _table_to_arrays(table: pa.Table) -> Arrays:
    return {name: table[name].combine_chunks() for name in table.column_names}


class _PayloadCodec:
    """Converts entries of one schema to and from compressed payloads.

    Each entry's `address` is its final destination block.
    """

    def __init__(self, schema: str):
        entry_schema = f"address int, {schema}"
        self._schema = to_arrow_schema(StructType.fromDDL(entry_schema))
        self._make_entries = make_batch_builder(entry_schema)
        self._make_parcels = make_batch_builder(_PAYLOAD_SCHEMA)

    def packed(self, entries: Columns, next_hops: np.ndarray) -> pa.Table:
        order = np.argsort(next_hops, kind="stable")
        offsets = run_offsets(next_hops[order])
        sorted_entries = self._make_entries(entries).take(order)
        compress = zstandard.ZstdCompressor(1).compress
        payloads = [
            compress(sorted_entries[run].serialize())
            for run in map(slice, offsets, offsets[1:])
        ]
        destinations = next_hops[order[offsets[:-1]]]
        return pa.table(self._make_parcels({"block": destinations, "parcel": payloads}))

    def unpacked(self, parcels: pa.Table) -> Arrays:
        buffers = map(
            zstandard.ZstdDecompressor().decompress, parcels["parcel"].to_pylist()
        )
        batches = [pa.ipc.read_record_batch(buffer, self._schema) for buffer in buffers]
        return _table_to_arrays(pa.Table.from_batches(batches, self._schema))


class Answers(NamedTuple):
    """Response payloads addressed to the requesting blocks, with the codec to decode them."""

    parcels: DataFrame
    wrapping: _PayloadCodec

    def stored(self) -> "Answers":
        """Materialize the responses to an intermediate table so they can be reused."""
        return self._replace(parcels=stored(self.parcels, "answers"))


class BlockPartitioner:
    """Hash-partitions a table with about `n_bytes` of text into blocks by row content.

    Block assignment is deterministic, so responses stay valid when a block is recomputed after
    executor loss, but row order within it may differ. All uses within a query share one shuffle.
    """

    def __init__(self, rows: DataFrame, n_bytes: int):
        add_package_to_worker_path(rows.sparkSession)
        self._n_tasks = get_shuffle_partitions(rows.sparkSession)
        self._n_blocks = self._n_tasks * math.ceil(
            (n_bytes + 1) / BLOCK_BYTES / self._n_tasks
        )
        use_relays = self._n_blocks > MOST_BLOCKS_WITHOUT_RELAYS
        self._group_size = math.isqrt(self._n_blocks) if use_relays else 1
        block_id = pmod(xxhash64(*rows.columns), lit(self._n_blocks)).cast("int")
        self._rows = rows.withColumn("block", block_id)

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self._n_tasks, "block").groupBy("block")

    def _apply(
        self, func: Callable[..., pa.Table], schema: str, responses: tuple
    ) -> DataFrame:
        blocks = self._by_block(self._rows)
        codecs = [response.wrapping for response in responses]
        if not responses:
            return blocks.applyInArrow(
                lambda block: func(_table_to_arrays(block)), schema
            )

        def apply_with_responses(block: pa.Table, parcels: pa.Table) -> pa.Table:
            received = [
                codec.unpacked(parcels.filter(pc.field("question") == request_id))
                for request_id, codec in enumerate(codecs)
            ]
            return func(_table_to_arrays(block), *received)

        tagged = [
            response.parcels.withColumn("question", lit(i))
            for i, response in enumerate(responses)
        ]
        payloads = self._by_block(reduce(DataFrame.unionByName, tagged))
        return blocks.cogroup(payloads).applyInArrow(apply_with_responses, schema)

    def _relayed(self, parcels: DataFrame, codec: _PayloadCodec) -> DataFrame:
        def forward(payloads: pa.Table) -> pa.Table:
            entries = codec.unpacked(payloads)
            return codec.packed(entries, entries["address"].to_numpy())

        if self._group_size == 1:
            return parcels
        return self._by_block(parcels).applyInArrow(forward, _PAYLOAD_SCHEMA)

    def map(
        self, func: Callable[..., Columns], schema: str, *responses: Answers
    ) -> DataFrame:
        """Call `func(block, *block_responses)` per block, passing dicts of Arrow arrays."""
        build_batch = make_batch_builder(schema)
        return self._apply(
            lambda *args: pa.table(build_batch(func(*args))), schema, responses
        )

    def ask(
        self,
        request_fn: Callable[..., Columns],
        request_schema: str,
        response_fn: Callable[[Arrays], tuple[np.ndarray, Columns]],
        response_schema: str,
        *prior_responses: Answers,
    ) -> Answers:
        """Route entries to the blocks that own their keys, and return responses to pass to `map`.

        `request_fn(block, *prior_responses)` returns the entries, each with a uniformly distributed
        64-bit `key`. `response_fn(entries)` receives all entries in a key range, and returns the
        indices of those it responds to along with the responses.
        """
        n_blocks = self._n_blocks
        group_size = self._group_size
        request_codec = _PayloadCodec(f"sender int, {request_schema}")
        response_codec = _PayloadCodec(response_schema)

        def pack_for_next_hop(
            codec: _PayloadCodec, entries: Columns, sender: int
        ) -> pa.Table:
            group = entries["address"] // group_size
            return codec.packed(entries, group * group_size + sender % group_size)

        def send_requests(block: Arrays, *received: Arrays) -> pa.Table:
            entries = request_fn(block, *received)
            block_id = block["block"][0].as_py()
            addresses = range_partition_ids(entries["key"], n_blocks)
            routing_cols = {
                "address": addresses,
                "sender": np.full_like(addresses, block_id),
            }
            return pack_for_next_hop(
                request_codec, {**routing_cols, **entries}, block_id
            )

        def handle_requests(parcels: pa.Table) -> pa.Table:
            entries = request_codec.unpacked(parcels)
            indices, responses = response_fn(entries)
            addresses = entries["sender"].to_numpy()[indices]
            return pack_for_next_hop(
                response_codec,
                {"address": addresses, **responses},
                parcels["block"][0].as_py(),
            )

        requests_df = self._relayed(
            self._apply(send_requests, _PAYLOAD_SCHEMA, prior_responses), request_codec
        )
        responses_df = self._by_block(requests_df).applyInArrow(
            handle_requests, _PAYLOAD_SCHEMA
        )
        return Answers(self._relayed(responses_df, response_codec), response_codec)

    def census(
        self, key_fn: Callable[..., tuple], *prior_responses: Answers
    ) -> Answers:
        """Count keys across all blocks. Use `GlobalKeyStats` to read the responses.

        `key_fn(block, *prior_responses)` returns uniformly distributed keys, along with either None
        or a value for each key, which is aggregated with min.
        """

        def pre_aggregate(block: Arrays, *received: Arrays) -> Columns:
            keys, values = key_fn(block, *received)
            order = np.argsort(keys)
            keys = keys[order].view(np.int64)
            offsets = run_offsets(keys)
            values = np.zeros(len(keys), np.int64) if values is None else values[order]
            min_values = np.minimum.reduceat(values, offsets[:-1])
            return {
                "key": keys[offsets[:-1]],
                "count": np.diff(offsets),
                "least": min_values,
            }

        schema = "key long, count long, least long"
        return self.ask(
            pre_aggregate, schema, _aggregate_duplicate_keys, schema, *prior_responses
        )


def _aggregate_duplicate_keys(entries: Arrays) -> tuple[np.ndarray, Columns]:
    keys = entries["key"].to_numpy()
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    counts, min_values = (
        np.repeat(
            ufunc.reduceat(entries[name].to_numpy()[order], offsets[:-1]),
            np.diff(offsets),
        )
        for name, ufunc in (("count", np.add), ("least", np.minimum))
    )
    is_duplicate = counts > 1
    indices = order[is_duplicate]
    return indices, {
        "key": keys[indices],
        "count": counts[is_duplicate],
        "least": min_values[is_duplicate],
    }


class GlobalKeyStats:
    """Global `counts` for selected keys of a block, and the min value (`least`) of duplicates."""

    def __init__(self, responses: Arrays, keys: np.ndarray):
        indices = pd.Index(responses["key"].to_numpy()).get_indexer(keys.view(np.int64))
        # Keys without a response get index -1, which selects the appended default.
        self.counts = np.append(responses["count"].to_numpy(), 1)[indices]
        self.least = np.append(responses["least"].to_numpy(), np.iinfo(np.int64).max)[
            indices
        ]
