"""Test BPE, WordPiece counts and sequence packing against `tokenizers` and exhaustive search."""

import random
import sys
from functools import cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from gridgauge.llm import bpe, packing, prefix_bpe, token_counts
from gridgauge.llm.prefix_bpe import PrefixEncoder
from gridgauge.llm.storage import vocabulary_path
from gridgauge.llm.tables import PIECE_VOCABULARY
from tests.llm.corpora import (
    sorted_rows,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    get_tokenizer_path,
)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


def ids_of(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def codec() -> bpe.WordBpe:
    with open(get_tokenizer_path(), encoding="utf-8") as file:
        return bpe.WordBpe(file.read())


@settings(max_examples=150, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_prefix_encoder_matches_reference_bpe_for_random_merges(rng):
    merges, tokens = [], ["a", "b"]
    for _ in range(14):
        left, right = rng.choices(range(len(tokens)), k=2)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    pairs = [(tokens[left], tokens[right]) for left, right, _ in merges]
    model = models.BPE(
        {token: token_id for token_id, token in enumerate(tokens)}, pairs
    )
    for length in (1, 20, 90):
        symbols = rng.choices([0, 1], k=length)
        actual, _ = PrefixEncoder([0, 1], merges).encode(
            np.array(symbols), np.array([0, length])
        )
        assert actual.tolist() == [
            t.id for t in model.tokenize("".join("ab"[s] for s in symbols))
        ]


def test_encoding_matches_reference_across_unicode(codec):
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode, 97)]
    texts = [
        " ".join(f"A{chr(p)}b{chr(p)}1" for p in code_points[n::50]) for n in range(50)
    ]
    texts += [
        "<|startoftext|><|ENDOFTEXT|>!<|endoftext|>'S",
        "they'll''d é ﬁ ΟΔΟΣ",
        "a" * 999,
    ]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert list(map(unpacked, actual)) == list(map(ids_of, texts))


@pytest.mark.parametrize("n_slots", [3, 1009])
def test_codec_cache_does_not_affect_token_ids(codec, monkeypatch, n_slots):
    monkeypatch.setattr(prefix_bpe, "_N_SLOTS", n_slots)
    first, second = (random_text(random.Random(seed + n_slots), 300) for seed in (1, 2))
    for text in [first, first, f"{second} {first.upper()} {first}", "", second]:
        assert unpacked(codec.encode(pa.array([text]))[0].as_py()) == ids_of(text)


def test_decode_skips_unknown_token_ids(codec):
    ids = [320, 60_000, 49_407, 2]
    actual = codec.decode(pa.array([b"", np.array(ids, "<u4").tobytes()])).to_pylist()
    assert actual == ["", library().decode(ids, skip_special_tokens=False)]


def test_rejects_tokenizer_that_crosses_word_boundaries():
    with open(vocabulary_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="word ends"):
            bpe.WordBpe(file.read())


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_bpe_round_trip_handles_edge_cases(spark, rows):
    docs_df = make_documents_df(spark, rows, ["ids", "decoded", "key"])
    encoded_df = bpe.encode(docs_df, get_tokenizer_path(), and_decode=True)
    tokenized_rows = [(doc_id, ids_of(text)) for doc_id, text in rows]
    expected = [
        (doc_id, "extra", ids, library().decode(ids, False))
        for doc_id, ids in tokenized_rows
    ]
    actual = (
        (r.doc_id, r.key, unpacked(r.ids), r.decoded) for r in encoded_df.collect()
    )
    assert sorted_rows(actual) == sorted_rows(expected)
    decoded_df = bpe.decode(
        bpe.encode(docs_df, get_tokenizer_path()), get_tokenizer_path()
    )
    assert sorted_rows(decoded_df.collect()) == sorted_rows(
        (*row[:2], row[3]) for row in expected
    )


def make_greedy_tokenizer(pieces) -> Tokenizer:
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def reference_token_counts(tokenizer: Tokenizer, text: str | None) -> tuple:
    encoding = tokenizer.encode(text or "")
    return len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(st.from_regex("(##)?[abc]{1,4}", fullmatch=True), max_size=25),
    st.text("aabbc #"),
)
def test_wordpiece_counts_match_greedy_tokenizer_for_any_vocabulary(pieces, text):
    actual = token_counts.WordPieceCounter(pieces).count(pa.array([text]))
    assert tuple(column[0] for column in actual.values()) == reference_token_counts(
        make_greedy_tokenizer(pieces), text
    )


def test_long_word_is_counted_in_single_pass():
    counter = token_counts.WordPieceCounter(["a", "##a", "##" + "a" * 2000 + "b"])
    assert counter.pieces_in("a" * 500_000) == 500_000


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_token_counts_handle_edge_cases(spark, rows):
    # Truncate the very long word: `tokenizers` takes cubic time in the word length.
    rows = [(doc_id, text[:300] if doc_id == 9006 else text) for doc_id, text in rows]
    pieces = token_counts.sentencepiece_to_wordpiece(vocabulary_path(PIECE_VOCABULARY))
    actual = token_counts.with_token_counts(
        make_documents_df(spark, rows, ["n_words"]), pieces
    ).collect()
    tokenizer = make_greedy_tokenizer(pieces)
    assert sorted_rows(actual) == sorted_rows(
        (*row, *reference_token_counts(tokenizer, row[1])) for row in rows
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 8), st.sampled_from([0, 1, 5, 20])), min_size=1)
)
def test_find_optimal_splits_minimizes_cost(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)]).tolist()
    penalty = dict(zip(positions, [0, *(cost for _, cost in steps)]))
    min_cost = {0: 0}
    for end in positions[1:]:
        candidate_costs = (
            min_cost[start] + 8 - (end - start)
            for start in min_cost
            if end - start <= 8
        )
        min_cost[end] = min(candidate_costs) + penalty[end]

    splits = packing.find_optimal_splits(positions, list(penalty.values()), 8)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and max(np.diff(splits)) <= 8
    assert (
        sum(8 - (end - start) + penalty[end] for start, end in pairwise(splits))
        == min_cost[splits[-1]]
    )


def unpack_documents(pieces, context_length: int) -> list[tuple]:
    """Reassemble documents from packed pieces in training order, validating offsets and lengths."""
    documents = []
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence in groupby(sorted_pieces, lambda piece: piece.sequence_id):
        offset = 0
        for piece in sequence:
            if piece.start == 0:
                documents.append((piece.doc_id, piece.doc_tokens, []))
            assert (piece.offset, piece.start) == (offset, len(documents[-1][2]))
            documents[-1][2].extend(unpacked(piece.ids))
            offset += piece.length
        assert offset <= context_length
    return documents


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_packing_preserves_tokens_and_document_order(spark, rows, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK_BYTES", 1000)
    actual = unpack_documents(
        packing.pack_documents(
            make_documents_df(spark, rows), get_tokenizer_path()
        ).collect(),
        4096,
    )
    expected = [
        (doc_id, len(ids_of(text)) + 1, [*ids_of(text), 2]) for doc_id, text in rows
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    doc_ids = [doc_id for doc_id, *_ in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))


def test_packing_splits_at_boundaries_with_little_padding(spark):
    rng = random.Random(8)
    rows = [(doc_id, random_text(rng, rng.randint(5, 700))) for doc_id in range(300)]
    pieces_df = packing.pack_documents(
        make_documents_df(spark, rows), get_tokenizer_path()
    )
    sequences = packing.assemble_sequences(pieces_df).collect()
    assert {len(row.ids) for row in sequences} == {4 * 4096}
    assert sum(row.n_tokens for row in sequences) > 0.98 * 4096 * len(sequences)
    last_token_ids = [unpacked(row.ids)[row.n_tokens - 1] for row in sequences]
    assert np.isin(last_token_ids, [2, *ids_of(".")]).mean() > 0.95


def test_power_of_two_length_sequence_is_not_padded(spark):
    pieces_df = packing.pack_documents(
        make_documents_df(spark, [(2, "c"), (1, "a b c d e")]), get_tokenizer_path()
    )
    (sequence,) = packing.assemble_sequences(pieces_df).collect()
    assert unpacked(sequence.ids) == [*ids_of("a b c d e"), 2, *ids_of("c"), 2]


def test_packing_is_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK_BYTES", 1000)
    rng = random.Random(9)
    docs_df = make_documents_df(
        spark,
        [(doc_id, random_text(rng, rng.randint(1, 30))) for doc_id in range(4000)],
    )
    first, second = (
        packing.pack_documents(
            docs_df.repartition(n_partitions), get_tokenizer_path()
        ).collect()
        for n_partitions in (2, 7)
    )
    assert len({piece.sequence_id >> 32 for piece in first}) == 4
    assert sorted_rows(first) == sorted_rows(second)
