"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The automaton is LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), with each node's
list of failure pops reduced to its length.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from gridgauge.llm.arrays import segment_sums
from gridgauge.llm.tasks import Columns, with_text_metrics
from gridgauge.llm.words import WordOffsets

CONTINUATION_PREFIX = "##"

# Each Unicode punctuation character or ASCII symbol counts as a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")

_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1


def sentencepiece_to_wordpiece(model_path: str) -> list[str]:
    """Convert a SentencePiece vocabulary to WordPiece. Any single character may start a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    vocab = set()
    for piece_id in range(model.vocab_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if not piece.startswith("▁"):
            vocab.add(CONTINUATION_PREFIX + piece)
        if piece.startswith("▁") or len(piece) == 1:
            initial_piece = piece.lstrip("▁")
            if initial_piece and not initial_piece.startswith(CONTINUATION_PREFIX):
                vocab.add(initial_piece)
    return sorted(vocab)


class WordPieceCounter:
    """A vocabulary trie with separate roots for word-initial and continuation pieces.

    When a node has no edge for the next character, greedy matching would emit `_popped[node]`
    pieces and resume at `_failure[node]`, so no character is read twice.
    """

    def __init__(self, vocab: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._add(piece) for piece in vocab}
        self._failure = [_NOWHERE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                link = (
                    (_INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._link(parent, char)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def _add(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if char not in self._edges[node]:
                self._edges[node][char] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][char]
        return node

    def _link(self, parent: int, char: str) -> tuple[int, int]:
        node = self._failure[parent]
        n_popped = self._popped[parent]
        while node != _NOWHERE:
            if char in self._edges[node]:
                return self._edges[node][char], n_popped
            node, n_popped = self._failure[node], n_popped + self._popped[node]
        return _NOWHERE, 0

    def pieces_in(self, word: str) -> int:
        """Count a word's pieces using longest-match-first; return 0 if it cannot be tokenized."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, count = _WORD_START, 0
        for char in word:
            while (next_node := edges[node].get(char)) is None:
                node, count = failure[node], count + popped[node]
                if node == _NOWHERE:
                    return 0
            node = next_node
        while node > _INSIDE_WORD:
            node, count = failure[node], count + popped[node]
        return count if node == _INSIDE_WORD else 0

    def count(self, texts: pa.Array) -> Columns:
        """Count words, tokens and unknown words per text, tokenizing each distinct word once."""
        words = WordOffsets(texts)
        word_ids, distinct_words = words.numbered()
        counts = np.array(
            list(map(self._tally, distinct_words.to_pylist())), np.int64
        ).reshape(-1, 3)
        return {
            name: segment_sums(column[word_ids], words.bounds)
            for name, column in zip(("n_words", "n_tokens", "n_unknown"), counts.T)
        }

    def _tally(self, span: str) -> tuple[int, int, int]:
        words = [span] if span.isalpha() else _WORD_PATTERN.findall(span)
        counts = list(map(self.pieces_in, words))
        n_unknown = counts.count(0)
        return len(counts), sum(counts) + n_unknown, n_unknown


def with_token_counts(docs: DataFrame, vocab: Iterable[str]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for each row's full `text`, without a shuffle.

    `vocab` is a WordPiece vocabulary in which `##` marks continuation pieces. Words are split on
    whitespace and punctuation, and have no length limit. A word that cannot be tokenized with the
    vocabulary counts as one unknown token.

    Null and empty texts get counts of 0. Rows are processed independently, so duplicates are kept
    and empty input gives empty output. Other columns pass through, except that existing columns
    with the three output names are overwritten.
    """
    counter = docs.sparkSession.sparkContext.broadcast(WordPieceCounter(vocab))
    schema = "n_words long, n_tokens long, n_unknown long"
    return with_text_metrics(docs, lambda texts: counter.value.count(texts), schema)
