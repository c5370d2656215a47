"""Row keys for identifying and ordering rows, even when ids are null or duplicated."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from gridgauge.llm.storage import stored
from gridgauge.llm.tasks import text_bytes, text_or_empty

ROW_KEY_SCHEMA = "row_key struct<rank: long, digest: long>"

_NULL_RANK = np.iinfo(np.int64).max


def row_key() -> Column:
    """Build a sortable key from the id (nulls last) and text hash, shared only by duplicates."""
    rank = coalesce(col("doc_id").cast("long"), lit(_NULL_RANK)).alias("rank")
    return struct(rank, xxhash64(text_or_empty()).alias("digest")).alias("row_key")


def doc_id_from_key(key_col: str) -> Column:
    """Extract the original document id from a row key column."""
    return nullif(col(key_col)["rank"], lit(_NULL_RANK))


class DistinctRows:
    """A table's deduplicated `rows`, with `doc_id`, `row_key`, non-null `text` and `n_copies`.

    Blocks are partitioned by content, so all duplicates of a row would land in the same block.
    Aggregating first avoids this skew: even a row that makes up a third of the table is reduced
    to one row per task. The text shuffle is skipped if there are no duplicates. `n_bytes` is the
    total text size of the distinct rows.
    """

    def __init__(self, docs: DataFrame):
        keyed_df = docs.select(
            col("doc_id").cast("long"), row_key(), text_or_empty().alias("text")
        )
        n_copies = count("*").alias("n_copies")
        key_stats = keyed_df.groupBy("row_key").agg(
            F.max(text_bytes()).alias("n_bytes"), n_copies
        )
        self.n_bytes, self._n_repeated = key_stats.agg(
            zeroifnull(F.sum("n_bytes")), count_if(col("n_copies") > 1)
        ).first()
        self._all_keys = keyed_df.select("row_key")
        if self._n_repeated:
            self.rows = keyed_df.groupBy(*keyed_df.columns).agg(n_copies)
        else:
            self.rows = keyed_df.withColumn("n_copies", lit(1).cast("long"))

    def for_every_copy(self, results: DataFrame) -> DataFrame:
        """Restore duplicates by repeating each `row_key`'s result once per original row."""
        if not self._n_repeated:
            return results
        # Both join sides are plain scans, so adaptive query execution can split skewed partitions.
        return self._all_keys.join(stored(results, "distinct"), "row_key").select(
            results.columns
        )


def deduplicate_excluding_keys(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Return one full row of `docs` per struct `key`, omitting keys in `excluded_keys`."""
    # JSON gives both join keys the same type, so the join can reuse the preceding shuffle.
    keyed_df = docs.select(struct("*").alias("row"), to_json(key).alias("key"))
    excluded_df = excluded_keys.select(
        to_json(excluded_keys[0]).alias("key")
    ).distinct()
    return (
        keyed_df.dropDuplicates(["key"])
        .join(excluded_df, "key", "left_anti")
        .select("row.*")
    )
