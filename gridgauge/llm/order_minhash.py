"""Near-duplicate detection using Order MinHash (Marçais et al., 2019) and banded alignment.

Standard MinHash treats a text as a set, so it cannot distinguish a copy from the same sentences
reordered or repeated. Order MinHash labels each shingle with its occurrence index and builds each
key from several minimum-hash shingles, in the order they appear in the text.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridgauge.llm.arrays import (
    offsets_to_parent_indices,
    positions_within_runs,
    duplicate_indices,
)
from gridgauge.llm.hashing import mix_hash, odd_multipliers
from gridgauge.llm.linking import NearDuplicateLinker
from gridgauge.llm.rows import DistinctRows, doc_id_from_key
from gridgauge.llm.similarity import ShingleBatch, SimilarityThresholds
from gridgauge.llm.storage import stores_only_its_result


def _label_by_occurrence(shingles: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    per_text_hashes = shingles + text_indices.astype(np.uint64)
    duplicates = duplicate_indices(per_text_hashes)
    duplicates = duplicates[np.argsort(per_text_hashes[duplicates], kind="stable")]
    labelled = shingles.copy()
    labelled[duplicates] += positions_within_runs(per_text_hashes[duplicates]).astype(
        np.uint64
    )
    return mix_hash(labelled)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes `n_keys` keys per text, each from the `n_minima` lowest shingles of a random permutation.

    Texts that share a fraction J of their labelled shingles, in the same order, collide on a key
    with probability `J ** n_minima`. At J = 0.8 the defaults miss 3 pairs in 100 million.
    """

    n_keys: int = 24
    n_minima: int = 3

    def __call__(self, texts: ShingleBatch) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(texts.bounds)
        text_indices = offsets_to_parent_indices(texts.bounds)
        labelled = _label_by_occurrence(texts.hashes, text_indices).astype(np.uint32)
        # Sort only the few dozen lowest values per text; they almost certainly include its minima.
        sample_fraction = np.minimum((2 * self.n_minima + 24) / sizes, 1)
        thresholds = (sample_fraction * np.iinfo(np.uint32).max).astype(np.uint32)[
            text_indices
        ]

        keys = np.zeros((self.n_keys, len(sizes)), np.uint64)
        for key, multiplier in zip(keys, odd_multipliers(self.n_keys, np.uint32)):
            values = labelled * multiplier
            candidates = np.flatnonzero(values <= thresholds)
            candidates = candidates[
                np.argsort(
                    text_indices[candidates] << 32 | values[candidates], kind="stable"
                )
            ]
            minima = np.sort(
                candidates[
                    positions_within_runs(text_indices[candidates]) < self.n_minima
                ]
            )
            ordered_values = (
                positions_within_runs(text_indices[minima]) << 32 | values[minima]
            )
            np.add.at(
                key,
                text_indices[minima],
                mix_hash(mix_hash(ordered_values) + texts.hashes[minima]),
            )
        return mix_hash(keys.T.ravel()), self.n_keys * np.arange(len(sizes) + 1)


NEAR_DUPLICATE_LINKER = NearDuplicateLinker(
    OrderMinHash(), SimilarityThresholds(5, min_jaccard=0.8, min_edit_similarity=0.8)
)


@stores_only_its_result
def near_copies(
    docs: DataFrame, linker: NearDuplicateLinker = NEAR_DUPLICATE_LINKER
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster.

    Returns one row per document with `doc_id`, `class_id`, `class_size`, `kept` and `row_key`.

    By default, two whole texts match if, after lowercasing, both the Jaccard similarity of their
    five-word shingles and their word-level edit similarity are at least 0.8. A cluster is a
    connected component of matches. Its id is its minimum `doc_id`, and that document is kept.

    Texts under five words only match texts with the same words, so null, empty and blank texts form
    one cluster. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the
    same id and text all count towards the cluster size and get the same result. Empty input
    produces empty output. Other columns are ignored.
    """
    distinct = DistinctRows(docs)
    clusters_df = linker.classes(distinct.rows, distinct.n_bytes, col("n_copies"))
    return distinct.for_every_copy(clusters_df).select(
        "doc_id",
        doc_id_from_key("first").alias("class_id"),
        "class_size",
        (col("row_key") == col("first")).alias("kept"),
        "row_key",
    )
