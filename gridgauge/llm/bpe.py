"""Corpus encoding and decoding using byte-level BPE with an end-of-word suffix.

Token IDs are stored in a binary column as little-endian uint32 values, the format that training
code memory-maps.
"""

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from gridgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_byte_buffer,
)
from gridgauge.llm.prefix_bpe import PrefixEncoder
from gridgauge.llm.tasks import Columns, transform_column, add_package_to_worker_path
from gridgauge.llm.words import WordOffsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# These normalizers never look across whitespace, so each distinct word can be encoded just once.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Common Latin, Cyrillic, punctuation, Han and Hangul: already NFC, stable across Unicode versions.
_PLAIN_WORD_PATTERN = "^[!-~¡-ſЀ-џ‐-‧一-龥가-힣]+$"
# This byte never occurs in valid UTF-8, so it distinguishes special tokens from ordinary pieces.
_SPECIAL_MARKER = b"\xff"


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 and up."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(0x100))
    ]


class WordBpe:
    """A BPE codec built from the JSON of a tokenizer file.

    Only normalization and pre-tokenization are delegated to `tokenizers`.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        word_suffix = model.get("end_of_word_suffix")
        normalizers = (spec["normalizer"] or {}).get("normalizers")
        if not word_suffix or normalizers != _WORDWISE_NORMALIZERS or spec["decoder"]:
            raise ValueError(
                "expected a lower-casing BPE with word ends and without a decoder"
            )

        # Symbol b is byte b inside a word; symbol 256 + b is the same byte at the end of a word.
        alphabet = [
            vocabulary[c + suffix]
            for suffix in ("", word_suffix)
            for c in _bytes_to_unicode()
        ]
        merges = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b])
            for a, b in model["merges"]
        ]
        self._encoder = PrefixEncoder(alphabet, merges)
        self._byte_of = {
            character: byte for byte, character in enumerate(_bytes_to_unicode())
        }

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special_names = list(special_tokens)
        self._special_pieces = pa.array(
            [_SPECIAL_MARKER + t.encode() for t in special_tokens], pa.binary()
        )
        packed_ids = [
            np.array(token_id, TOKEN_ID_DTYPE).tobytes()
            for token_id in special_tokens.values()
        ]
        self._special_ids = pa.array(packed_ids, pa.binary())
        self._around_specials = regex.compile(r"(\L<names>)", names=self._special_names)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._piece_or_space = regex.compile(f" |{pattern}")
        preprocessing_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._cleaner = Tokenizer.from_str(json.dumps(preprocessing_spec))

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | special_tokens).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )
        self._recent = pa.array([], pa.string()), pa.array([], pa.binary())

    def _plain_pieces(self, words: pa.Array) -> pa.Array:
        """Pre-tokenize words that only need lowercasing, in a single regex pass."""
        text = " ".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(self._piece_or_space.findall(text), pa.binary())
        is_piece = pc.not_equal(matches, b" ").to_numpy(zero_copy_only=False)
        space_indices = np.flatnonzero(~is_piece)
        return to_list_array(
            matches.filter(is_piece),
            np.r_[0, space_indices - np.arange(len(space_indices))],
        )

    def _pieces(self, word: str) -> list[bytes]:
        """Split an arbitrary word into special tokens and normalized pieces."""
        pieces = []
        for part in (
            self._around_specials.split(word) if self._special_names else [word]
        ):
            if part in self._special_names:
                pieces.append(_SPECIAL_MARKER + part.encode())
                continue
            normalized = self._cleaner.normalizer.normalize_str(part)
            for piece, _ in self._cleaner.pre_tokenizer.pre_tokenize_str(normalized):
                pieces.append(bytes(map(self._byte_of.get, piece)))
        return pieces

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        data, offsets = get_byte_buffer(pieces)
        symbols = data.astype(np.int64)
        symbols[offsets[1:] - 1] += 256
        ids, id_offsets = self._encoder.encode(symbols, offsets)
        special_ids = self._special_ids.take(pc.index_in(pieces, self._special_pieces))
        return pc.coalesce(
            special_ids, to_binary_array(ids.astype(TOKEN_ID_DTYPE), id_offsets)
        )

    def _word_ids(self, distinct_words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
        for token in self._special_names:
            is_plain = pc.and_not(is_plain, pc.match_substring(distinct_words, token))
        fallback_pieces = map(
            self._pieces, distinct_words.filter(pc.invert(is_plain)).to_pylist()
        )
        pieces_by_word = pa.concat_arrays(
            [
                pa.array(fallback_pieces, pa.list_(pa.binary())),
                self._plain_pieces(distinct_words.filter(is_plain)),
            ]
        )
        inverse_order = pc.rank(is_plain, tiebreaker="first").to_numpy() - 1

        pieces = pieces_by_word.flatten().dictionary_encode()
        data, offsets = get_byte_buffer(
            self._piece_ids(pieces.dictionary).take(pieces.indices)
        )
        return to_binary_array(data, offsets[pieces_by_word.offsets.to_numpy()]).take(
            inverse_order
        )

    def encode_words(self, words: WordOffsets) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token IDs of all words, and each word's offsets into them.

        Each distinct word is encoded once, and cached results from the previous call are reused.
        """
        word_indices, distinct_words = words.numbered()
        cached_words, cached_ids = self._recent
        word_ids = cached_ids.take(pc.index_in(distinct_words, cached_words))
        is_cache_miss = word_ids.is_null()
        word_ids = pc.replace_with_mask(
            word_ids,
            is_cache_miss,
            self._word_ids(distinct_words.filter(is_cache_miss)),
        )
        self._recent = distinct_words, word_ids
        data, byte_offsets = get_byte_buffer(word_ids.take(word_indices))
        return data.view(TOKEN_ID_DTYPE), byte_offsets // TOKEN_ID_DTYPE.itemsize

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs."""
        words = WordOffsets(texts)
        ids, offsets = self.encode_words(words)
        return to_binary_array(ids, offsets[words.bounds])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row to space-separated tokens, skipping out-of-vocabulary IDs."""
        data, byte_offsets = get_byte_buffer(packed_ids)
        tokens = self._names.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(self._names) - 1)
        )
        offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(to_list_array(tokens.drop_null(), offsets), " ")


@lru_cache(maxsize=1)
def _load_codec(description: str) -> WordBpe:
    return WordBpe(description)


def broadcast_codec(spark: SparkSession, tokenizer_path: str) -> Callable[[], WordBpe]:
    """Broadcast a tokenizer file and return a function that gets the worker's cached codec."""
    add_package_to_worker_path(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        broadcast_json = spark.sparkContext.broadcast(file.read())
    return lambda: _load_codec(broadcast_json.value)


def encode(docs: DataFrame, tokenizer_path: str, and_decode: bool = False) -> DataFrame:
    """Replace each row's full `text` with packed token `ids`, without a shuffle.

    If `and_decode` is set, also add the output of `decode` in the same Python round trip.

    No special tokens are added, but those present in the text map to their IDs. Null, empty and
    blank texts produce no IDs. Rows are encoded independently, so duplicates are preserved and
    empty input gives empty output. Other columns pass through, unless an output column of the same
    name overwrites them.
    """
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = get_codec().encode(texts.fill_null(""))
        return (
            {"ids": ids, "decoded": get_codec().decode(ids)}
            if and_decode
            else {"ids": ids}
        )

    schema = "ids binary, decoded string" if and_decode else "ids binary"
    return transform_column(docs, "text", encode_batch, schema)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `ids` with space-separated tokens in `decoded`. Null decodes to an empty string."""
    get_codec = broadcast_codec(df.sparkSession, tokenizer_path)
    return transform_column(
        df,
        "ids",
        lambda ids: {"decoded": get_codec().decode(ids.fill_null(b""))},
        "decoded string",
    )
