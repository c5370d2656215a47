"""Deduplicate paragraphs and passages across documents, keeping those in the earliest document."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    octet_length,
    posexplode,
    split,
    struct,
    when,
    zeroifnull,
)

from gridgauge.llm.arrays import lengths_to_offsets
from gridgauge.llm.hashing import mix_hash, odd_multipliers
from gridgauge.llm.linking import NearDuplicateLinker
from gridgauge.llm.passages import find_duplicate_passages
from gridgauge.llm.rows import DistinctRows, row_key
from gridgauge.llm.similarity import ShingleBatch, SimilarityThresholds
from gridgauge.llm.storage import stored, stores_only_its_result


@dataclass(frozen=True)
class MinHashBands:
    """Computes `n_bands` LSH keys, each from `n_rows` MinHashes, for texts of at least `min_words`."""

    n_bands: int
    n_rows: int
    min_words: int

    @classmethod
    def tuned(
        cls,
        jaccard: float,
        recall: float = 0.9999,
        max_hashes: int = 64,
        min_words: int = 20,
    ) -> "MinHashBands":
        """Choose the longest (most selective) bands that achieve `recall` at similarity `jaccard`."""
        for n_rows in range(max_hashes, 0, -1):
            band_miss_prob = 1 - jaccard**n_rows
            if band_miss_prob ** (max_hashes // n_rows) <= 1 - recall:
                n_bands = (
                    math.ceil(math.log(1 - recall, band_miss_prob))
                    if band_miss_prob
                    else 1
                )
                return cls(n_bands, n_rows, min_words)
        raise ValueError(f"{max_hashes} hashes cannot reach that recall")

    def __call__(self, texts: ShingleBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles = texts.hashes.astype(np.uint32)
        has_min_words = texts.n_words >= self.min_words
        keys = np.zeros((self.n_bands, has_min_words.sum()), np.uint64)
        multipliers = odd_multipliers(self.n_bands * self.n_rows, np.uint32)
        for hash_index, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(shingles * multiplier, texts.bounds[:-1])[
                has_min_words
            ]
            band = keys[hash_index // self.n_rows]
            band[:] = mix_hash(band + min_hashes + (hash_index << 32))
        return keys.T.ravel(), self.n_bands * lengths_to_offsets(has_min_words)


PARAGRAPH_LINKER = NearDuplicateLinker(
    MinHashBands.tuned(0.8), SimilarityThresholds(5, min_jaccard=0.8)
)


@stores_only_its_result
def _removals(
    docs: DataFrame, linker: NearDuplicateLinker, passage_words: int | None
) -> DataFrame:
    """Return the paragraph indices and passage byte ranges to remove for each affected `row_key`."""
    distinct = DistinctRows(docs)
    texts_df = distinct.rows
    n_bytes = distinct.n_bytes
    passages_df = docs.sparkSession.createDataFrame([], "start long, end long")
    if passage_words:
        passages_df = stored(
            find_duplicate_passages(texts_df, n_bytes, passage_words), "passages"
        )

    lines = posexplode(split("text", "\n")).alias("paragraph", "text")
    clusters_df = linker.classes(
        texts_df.select("row_key", lines).where(col("text") != ""), n_bytes
    )
    duplicate_paragraphs_df = clusters_df.where(col("row_key.rank") > col("first.rank"))
    passage_span = when(col("start").isNotNull(), array("start", "end"))
    return (
        duplicate_paragraphs_df.unionByName(passages_df, allowMissingColumns=True)
        .groupBy("row_key")
        .agg(
            collect_set("paragraph").alias("paragraphs"),
            collect_set(passage_span).alias("passages"),
        )
    )


def _remove_spans(
    text: bytes, paragraphs: list[int], passages: list[list[int]]
) -> bytes:
    """Remove the given paragraphs and passages, along with their surrounding whitespace.

    The remaining parts are joined by a newline if the removed text contained one, or else a space.
    """
    line_starts = [0, *accumulate(len(line) + 1 for line in text.split(b"\n"))]
    spans = sorted(
        [[line_starts[i], line_starts[i + 1] - 1] for i in paragraphs] + passages
    )
    parts, keep_end, position = [], 0, 0
    for start, end in [*spans, [len(text), len(text)]]:
        segment = text[position:start]
        if segment.strip():
            keep_start = start - len(segment.lstrip()) if position else 0
            if parts:
                parts.append(b"\n" if b"\n" in text[keep_end:keep_start] else b" ")
            keep_end = position + len(segment.rstrip()) if start < len(text) else start
            parts.append(text[keep_start:keep_end])
        position = max(position, end)
    return b"".join(parts)


def _remove_spans_batch(
    texts: pa.Array, paragraphs: pa.Array, passages: pa.Array
) -> pa.Array:
    rows = zip(
        texts.cast(pa.binary()).to_pylist(),
        paragraphs.to_pylist(),
        passages.to_pylist(),
    )
    return pa.array(
        [None if row[0] is None else _remove_spans(*row) for row in rows], pa.string()
    )


def _deduplicate_texts(
    docs: DataFrame, linker: NearDuplicateLinker, passage_words: int | None
) -> DataFrame:
    """Return each input row as a `row` struct, with its deduplicated text and removal metrics."""
    keyed_df = docs.select(struct("*").alias("row"), row_key())
    original_text = col("row.text")
    is_changed = col("paragraphs").isNotNull()
    deduped_text = arrow_udf(_remove_spans_batch, "string")(
        when(is_changed, original_text), "paragraphs", "passages"
    )
    # Removals grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    removals_df = _removals(docs, linker, passage_words).hint("shuffle_hash")
    return keyed_df.join(removals_df, "row_key", "left").select(
        "row",
        coalesce(deduped_text, original_text).alias("text"),
        is_changed.alias("changed"),
        zeroifnull(octet_length(original_text) - octet_length(deduped_text)).alias(
            "n_removed_bytes"
        ),
        zeroifnull(array_size("paragraphs")).alias("n_removed_paragraphs"),
        zeroifnull(array_size("passages")).alias("n_removed_passages"),
    )


def remove_repeats(
    docs: DataFrame,
    linker: NearDuplicateLinker = PARAGRAPH_LINKER,
    passage_words: int | None = 50,
) -> DataFrame:
    """Remove content from each `text` that already appears in a document with a smaller id.

    Each line is a paragraph. By default, paragraphs of twenty or more words match if their
    five-word shingles have an exact Jaccard similarity of at least 0.8. For each connected
    component, only the paragraphs in its earliest document are kept. A passage embedded in
    otherwise different paragraphs does not make them similar, so an exact-match pass also removes
    every span of `passage_words` words found in an earlier document. Both checks run on the
    original input, and duplicates within a single document are kept.

    Returns every row with `changed`, `n_removed_bytes`, `n_removed_paragraphs` and
    `n_removed_passages`; the last two may overlap. These overwrite existing columns of the same
    name, and other columns pass through. Null and empty texts are unchanged, and a text may become
    empty. Null ids sort last. Rows with the same id, including duplicate rows, are not deduplicated
    against each other. Empty input produces empty output.
    """
    deduped_df = _deduplicate_texts(docs, linker, passage_words)
    row = col("row")
    for name in deduped_df.columns[1:]:
        row = row.withField(name, col(name))
    return deduped_df.select(row.alias("row")).select("row.*")


def deduplicate_document_content(
    docs: DataFrame,
    linker: NearDuplicateLinker = PARAGRAPH_LINKER,
    passage_words: int | None = 50,
) -> DataFrame:
    """Like `remove_repeats`, but return only the input columns and drop rows whose text was emptied."""
    deduped_df = _deduplicate_texts(docs, linker, passage_words)
    # Filtering on the new text would make Spark evaluate the removal UDF twice.
    should_keep = ~col("changed") | (col("text") != "")
    row = col("row").withField("text", col("text"))
    return deduped_df.select(inline(when(should_keep, array(row))))
