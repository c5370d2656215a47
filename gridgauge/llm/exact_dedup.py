"""Exact text deduplication using an extendible hash index on shared storage."""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, when

from gridgauge.llm.extendible_hash import HashTable
from gridgauge.llm.hashing import mix_hash, range_partition_ids
from gridgauge.llm.storage import shuffles_released, stores_only_its_result
from gridgauge.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    iter_rows,
    text_or_empty,
)
from gridgauge.session import get_shuffle_partitions
from gridgauge.sinks import folders
from gridgauge.sinks.workspace import create_working_folder

_NULL_ID = np.iinfo(np.int64).min

# Each partition (`owner`) emits one metadata row for its hash table and one row per duplicate group.
_REPORT_SCHEMA = (
    "owner int, n_owners int, key_bits int, table_name string, "
    "text_sha256 string, keep_id long, group_size long"
)


def _compute_partition_keys(
    texts: pa.Array, n_partitions: int, key_bits: int
) -> Columns:
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts.to_pylist()), np.uint64, len(texts)
    )
    keys = mix_hash(hashes >> np.uint64(64 - key_bits))
    return {
        "owner": range_partition_ids(keys, n_partitions),
        "key": keys.view(np.int64),
        "text": texts,
    }


def _cast_text_to_binary(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


@dataclass(frozen=True)
class TextIndex:
    """Index of a corpus's distinct texts, stored in `folder` and reusable to deduplicate new data.

    Each task writes the hash table for its key range to a unique path. Only tables listed in the
    report committed by Spark are part of the index, so failed or retried tasks are safe.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, docs: DataFrame, folder: str, key_bits: int = 64) -> "TextIndex":
        """Index the `text` column, pre-aggregating duplicates before the shuffle to limit skew.

        Hash collisions are resolved by comparing bytes, so `key_bits` only affects performance.
        """
        spark = docs.sparkSession
        folder, n_partitions = folders.qualify_path(
            spark, folder
        ), get_shuffle_partitions(spark)

        def combine_duplicates(batches: Batches) -> Iterator[Columns]:
            for chunk in iter_chunks(batches):
                encoded = chunk["text"].dictionary_encode()
                indices = encoded.indices.to_numpy()
                max_ids = np.full(len(chunk), _NULL_ID)
                np.maximum.at(
                    max_ids, indices, chunk["doc_id"].fill_null(_NULL_ID).to_numpy()
                )
                aggregates = {
                    "n_rows": np.bincount(indices),
                    "top_id": max_ids[: indices.max() + 1],
                }
                yield {
                    **_compute_partition_keys(
                        encoded.dictionary, n_partitions, key_bits
                    ),
                    **aggregates,
                }

        def build_partition_index(batches: Batches) -> Iterator[Columns]:
            rows = iter_rows(batches, "owner", "key", "text", "n_rows", "top_id")
            for partition_id, partition_rows in groupby(rows, itemgetter(0)):
                table_name = f"range-{partition_id}-{uuid.uuid4().hex}"
                table = HashTable(f"{folder}/{table_name}")
                for row in partition_rows:
                    table.add(*row[1:])
                yield from _iter_duplicate_groups(table)
                table.close()
                metadata = {"n_owners": [n_partitions], "key_bits": [key_bits]}
                yield {"owner": [partition_id], "table_name": [table_name], **metadata}

        schema = "owner int, key long, text binary, n_rows long, top_id long"
        keyed_df = map_batches(_cast_text_to_binary(docs), combine_duplicates, schema)
        reports_df = map_batches(
            keyed_df.repartitionById(n_partitions, "owner"),
            build_partition_index,
            _REPORT_SCHEMA,
        )
        with shuffles_released(spark):
            reports_df.write.parquet(f"{folder}/reports")
        return cls(spark, folder)

    def _reports(self) -> DataFrame:
        return self.spark.read.schema(_REPORT_SCHEMA).parquet(f"{self.folder}/reports")

    def groups(self) -> DataFrame:
        """Return one row per duplicate group: `text_sha256`, `keep_id` and `group_size`."""
        groups_df = self._reports().where(col("group_size").isNotNull())
        return groups_df.select("text_sha256", "keep_id", "group_size")

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` with the indexed `keep_id` and `group_size` for its text.

        Texts missing from the index get a null `keep_id` and a `group_size` of 0.
        """
        # Collects only one row per key range.
        tables = self._reports().where(col("table_name").isNotNull()).collect()
        folder = folders.qualify_path(self.spark, self.folder)
        paths = {row.owner: f"{folder}/{row.table_name}" for row in tables}
        n_partitions, key_bits = (
            (tables[0].n_owners, tables[0].key_bits) if tables else (1, 64)
        )

        def add_partition_keys(batches: Batches) -> Iterator[Columns]:
            for chunk in iter_chunks(batches):
                yield {
                    "doc_id": chunk["doc_id"],
                    **_compute_partition_keys(chunk["text"], n_partitions, key_bits),
                }

        def probe_index(batches: Batches) -> Iterator[Columns]:
            rows = iter_rows(batches, "owner", "doc_id", "key", "text")
            for partition_id, partition_rows in groupby(rows, itemgetter(0)):
                table = (
                    HashTable.open(paths[partition_id])
                    if partition_id in paths
                    else None
                )
                results = (
                    (row[1], table and table.find(*row[2:])) for row in partition_rows
                )
                for batch in batched(results, 10_000):
                    yield {
                        "doc_id": [doc_id for doc_id, _ in batch],
                        "keep_id": [
                            entry and _id_or_null(entry.top_id) for _, entry in batch
                        ],
                        "group_size": [
                            entry.n_rows if entry else 0 for _, entry in batch
                        ],
                    }

        schema = "doc_id long, owner int, key long, text binary"
        keyed_df = map_batches(_cast_text_to_binary(docs), add_partition_keys, schema)
        # Any task can read any key range, so a heavily duplicated text can be split across tasks.
        partitioned_df = keyed_df.repartitionByRange(
            "owner", "doc_id"
        ).sortWithinPartitions("owner")
        return map_batches(
            partitioned_df, probe_index, "doc_id long, keep_id long, group_size long"
        )


def _id_or_null(doc_id: int) -> int | None:
    return None if doc_id == _NULL_ID else doc_id


def _iter_duplicate_groups(table: HashTable) -> Iterator[Columns]:
    for batch in batched(
        (entry for entry in table.entries() if entry.n_rows > 1), 10_000
    ):
        yield {
            "text_sha256": [
                hashlib.sha256(table.text_of(entry)).hexdigest() for entry in batch
            ],
            "keep_id": [_id_or_null(entry.top_id) for entry in batch],
            "group_size": [entry.n_rows for entry in batch],
        }


@stores_only_its_result
def _copy_groups(docs: DataFrame) -> DataFrame:
    return TextIndex.build(
        docs, create_working_folder(docs.sparkSession, "text_index")
    ).groups()


def exact_copies(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Among rows with byte-identical text of any length, the one with the largest id is marked as
    kept. Null text is treated as empty, and null ids rank lowest. Rows with the same id and text
    all count towards `group_size` and get the same `kept` flag. Empty input yields empty output.
    Other columns are ignored.
    """
    hashed_df = docs.select("doc_id", sha2(text_or_empty(), 256).alias("text_sha256"))
    is_unique = col("group_size").isNull()
    keep_id = when(is_unique, col("doc_id")).otherwise(col("keep_id"))
    # Both sides of the join are plain scans, so AQE can split a partition skewed by a large group.
    return hashed_df.join(_copy_groups(docs), "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )
