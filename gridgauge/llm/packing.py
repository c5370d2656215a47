"""Pack documents, in order, into training sequences while minimizing padding and document splits."""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, lit, rpad, when

from gridgauge.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
)
from gridgauge.llm.bpe import TOKEN_ID_DTYPE, WordBpe, broadcast_codec
from gridgauge.llm.id_ranges import range_partition_and_sort
from gridgauge.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    text_or_empty,
)
from gridgauge.llm.words import WordOffsets

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

_SENTENCE_MARKS = list(b".!?")
_LINE_BREAKS = list(b"\r\n")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Split penalties are measured in padding tokens."""

    window: int = 4096
    end_id: int = 2
    # A split between sentences truncates a document; a mid-sentence split also truncates a sentence.
    document_penalty: int = 32
    sentence_penalty: int = 256
    # Splits are optimized over roughly this many tokens at a time, which bounds task memory.
    run_tokens: int = 4_000_000

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("the window must hold at least one token")


class _TokenStream(NamedTuple):
    """Consecutive documents concatenated into one stream of token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray
    ends_sentence: np.ndarray


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the split positions that minimize padding plus penalties, including both endpoints.

    `positions` must be ascending, with adjacent values at most `window` apart.

    A sequence from `j` to `i` costs `window - (positions[i] - positions[j])` in padding, so for any
    `i` the best `j` is the one within the window that minimizes `cost[j] + positions[j]`. A
    monotonic queue on that sum finds it in constant time.
    """
    predecessors = [0] * len(positions)
    candidates = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while candidates[0][1] < position - window:
            candidates.popleft()
        best_score, _, predecessors[index] = candidates[0]
        cost_plus_position = best_score + window + penalties[index]
        while candidates and candidates[-1][0] >= cost_plus_position:
            candidates.pop()
        candidates.append((cost_plus_position, position, index))

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _find_split_candidates(
    run: _TokenStream, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return candidate split positions and their penalties, with fallback splits in long sentences."""
    doc_offsets = lengths_to_offsets(run.lengths)
    boundaries = np.union1d(doc_offsets, np.flatnonzero(run.ends_sentence) + 1)
    step = max(1, config.window // 64)
    n_fallbacks = (np.diff(boundaries) - 1) // step
    fallbacks = np.repeat(boundaries[:-1], n_fallbacks) + step * ranges(
        np.ones_like(n_fallbacks), n_fallbacks
    )
    positions = np.sort(np.concatenate([boundaries, fallbacks]))
    penalties = np.full(len(positions), config.document_penalty)
    penalties[np.searchsorted(positions, fallbacks)] = config.sentence_penalty
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _tokenize_chunk(chunk: pa.RecordBatch, codec: WordBpe, eos_id: int) -> _TokenStream:
    words = WordOffsets(chunk["text"])
    token_ids, token_offsets = codec.encode_words(words)
    doc_ends = token_offsets[words.bounds[1:]]

    is_final_word = np.isin(words.data[words.ends - 1], _SENTENCE_MARKS)
    is_final_word |= np.isin(words.data.take(words.ends, mode="clip"), _LINE_BREAKS)
    # Keep the EOS token with its document's last sentence.
    is_final_word &= (
        token_offsets[1:] < doc_ends[offsets_to_parent_indices(words.bounds)]
    )
    is_final_word &= np.diff(token_offsets) > 0
    ends_sentence = np.zeros(len(token_ids), bool)
    ends_sentence[token_offsets[1:][is_final_word] - 1] = True
    return _TokenStream(
        chunk["doc_id"].take(np.arange(len(chunk))),
        np.diff(doc_ends, prepend=0) + 1,
        np.insert(token_ids, doc_ends, eos_id),
        np.insert(ends_sentence, doc_ends, False),
    )


def _coalesce_streams(
    parts: Iterable[_TokenStream], target_tokens: int
) -> Iterator[_TokenStream]:
    def concat_streams(streams: list[_TokenStream]) -> _TokenStream:
        doc_ids, *other_fields = zip(*streams)
        return _TokenStream(
            pa.concat_arrays(doc_ids), *map(np.concatenate, other_fields)
        )

    buffer, n_tokens = [], 0
    for part in parts:
        buffer.append(part)
        n_tokens += len(part.ids)
        if n_tokens >= target_tokens:
            yield concat_streams(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield concat_streams(buffer)


def _pieces(run: _TokenStream, splits: np.ndarray, first_sequence_id: int) -> Columns:
    doc_offsets = lengths_to_offsets(run.lengths)
    piece_offsets = np.union1d(doc_offsets, splits)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    return {
        "doc_id": run.doc_ids.take(doc_indices),
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "doc_tokens": run.lengths[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - splits[sequence_indices],
        "ids": to_binary_array(run.ids, piece_offsets),
    }


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each `text`, append the EOS token, and split the token stream into sequences.

    Returns one row per piece (the part of a document that falls in one sequence) with its `ids`,
    its `start` in the document and its `offset` in the sequence. Sorting the pieces by
    `sequence_id` and `offset` yields all documents in `doc_id` order.

    The texts are range-partitioned by id in a single shuffle. Each task streams its partition in
    runs of roughly `config.run_tokens` tokens, and splits are optimal within each run. The output
    is deterministic for the same input and settings.

    A null or empty text produces only the EOS token, and a long text spans as many sequences as it
    needs. Null ids sort first, ties on id are broken by a hash of the text, and duplicate rows are
    packed once per occurrence. Empty input produces empty output. Other columns are ignored.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        parts = (
            _tokenize_chunk(chunk, get_codec(), config.end_id)
            for chunk in iter_chunks(batches)
        )
        for run in _coalesce_streams(parts, config.run_tokens):
            splits = np.array(
                find_optimal_splits(*_find_split_candidates(run, config), config.window)
            )
            yield _pieces(run, splits, next_sequence_id)
            next_sequence_id += len(splits) - 1

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Each partition ends in a partially filled sequence, so avoid partitions much smaller than a chunk.
    return map_batches(
        range_partition_and_sort(texts_df, CHUNK_BYTES), pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces_df: DataFrame, window: int = PackingConfig.window, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with `n_tokens` and the padded `ids`.

    Each sequence is padded to `window` tokens unless its length is already a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded_ids = rpad("ids", window * TOKEN_ID_DTYPE.itemsize, padding)
    return sequences_df.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )
