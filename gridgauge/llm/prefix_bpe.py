"""Byte-pair encoding using dynamic programming over prefixes instead of repeated merging.

A token sequence is a valid encoding if and only if the text of every adjacent pair encodes to the
same two tokens. Dropping the last token of an encoding therefore leaves the encoding of a prefix.
Each prefix has exactly one possible last token: of the tokens ending at that position, the one that
is compatible with the last token of the preceding prefix.
"""

import math
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from gridgauge.llm.arrays import lengths_to_offsets

_UNMERGED = _NO_TOKEN = -1
# Longer sequences are too rare to justify a round of array operations per symbol.
_MAX_VECTORISED_LENGTH = 32
# A prime, so that composite keys are distributed evenly across slots.
_N_SLOTS = 524_287


class _BoundedCache(dict):
    """Memoizes an integer function, clearing all entries when `capacity` is reached."""

    def __init__(self, func: Callable[[int], int], capacity: int = 500_000):
        self._function, self._capacity = func, capacity
        self._slots = np.full((_N_SLOTS, 2), -1)

    def __missing__(self, key: int) -> int:
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._function(key)
        return value

    def of_all(self, keys: np.ndarray) -> np.ndarray:
        """Look up keys in bulk, using a direct-mapped cache to avoid most Python-level lookups."""
        slots = keys % _N_SLOTS
        cached_keys, values = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        codes, unique_keys = pd.factorize(keys[misses])
        values[misses] = np.fromiter(
            map(self.__getitem__, unique_keys.tolist()), np.int64
        )[codes]
        update_indices = misses[np.unique(slots[misses], return_index=True)[1]]
        self._slots[slots[update_indices]] = np.c_[
            keys[update_indices], values[update_indices]
        ]
        return values


class PrefixEncoder:
    """BPE encoder for symbol sequences, where `alphabet[s]` is the base token for symbol `s`.

    `merges` lists (left, right, merged) tokens in priority order. Each merge must come after the
    merges that produce its left and right tokens.
    """

    def __init__(self, alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]]):
        self._n_symbols = len(alphabet)
        self._n_tokens = max([*alphabet, *(merged for _, _, merged in merges)]) + 1
        self._rank = [_UNMERGED] * self._n_tokens
        self._halves: dict[int, tuple[int, int]] = {}
        self._pair_rank: dict[int, int] = {}

        # Skip merges whose inputs are never adjacent, since the merged token is unreachable.
        token_symbols = {token: (symbol,) for symbol, token in enumerate(alphabet)}
        for rank, (left, right, merged) in enumerate(merges):
            pair_key = left * self._n_tokens + right
            if (
                left in token_symbols
                and right in token_symbols
                and self._stay_apart(pair_key)
            ):
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                self._halves[merged] = left, right
                self._rank[merged] = self._pair_rank[pair_key] = rank

        self._build_automaton(token_symbols)
        self._moves = _BoundedCache(self._move)
        self._compatible = _BoundedCache(self._stay_apart)

    def _stay_apart(self, pair_key: int) -> bool:
        """Return whether two tokens can be adjacent in a valid encoding.

        Undoes their merges in reverse order, checking that no cross-boundary merge takes priority.
        """
        left, right = divmod(pair_key, self._n_tokens)
        rank, rank_limit = self._rank, math.inf
        while (
            self._pair_rank.get(left * self._n_tokens + right, rank_limit) >= rank_limit
        ):
            if rank[left] > rank[right]:
                rank_limit = rank[left]
                left = self._halves[left][1]
            elif rank[right] != _UNMERGED:
                # Merges of equal rank are applied left to right.
                rank_limit = rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _build_automaton(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build an Aho-Corasick automaton to find the tokens ending at a position, longest first."""
        children: list[dict[int, int]] = [{}]
        token_by_state = {}
        self._length = np.zeros(self._n_tokens, np.int64)
        for token, symbols in token_symbols.items():
            state = 0
            for symbol in symbols:
                state = children[state].setdefault(symbol, len(children))
                if state == len(children):
                    children.append({})
            token_by_state[state], self._length[token] = token, len(symbols)

        self._edges = {
            state * self._n_symbols + symbol: child
            for state, edges in enumerate(children)
            for symbol, child in edges.items()
        }
        self._suffix = [0] * len(children)
        self._longest = np.full(len(children), _NO_TOKEN)
        self._shorter = np.full(self._n_tokens, _NO_TOKEN)
        queue = deque([0])
        while queue:
            state = queue.popleft()
            for symbol, child in children[state].items():
                if state:
                    self._suffix[child] = self._move(
                        self._suffix[state] * self._n_symbols + symbol
                    )
                suffix_token = self._longest[self._suffix[child]]
                self._longest[child] = token_by_state.get(child, suffix_token)
                if child in token_by_state:
                    self._shorter[token_by_state[child]] = suffix_token
                queue.append(child)

    def _move(self, edge: int) -> int:
        while edge not in self._edges:
            state, symbol = divmod(edge, self._n_symbols)
            edge = self._suffix[state] * self._n_symbols + symbol
        return self._edges[edge]

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of sequences into tokens and offsets, in time linear in the symbol count."""
        starts, ends = offsets[:-1], offsets[1:]
        last = np.empty(len(symbols), np.int64)
        output_mask = np.zeros(len(symbols), bool)
        is_short = ends - starts <= _MAX_VECTORISED_LENGTH
        self._encode_in_lockstep(
            symbols, starts[is_short], ends[is_short], last, output_mask
        )
        for span in map(slice, starts[~is_short], ends[~is_short]):
            self._encode_alone(symbols[span], last[span], output_mask[span])
        return last[output_mask], lengths_to_offsets(output_mask)[offsets]

    def _encode_alone(
        self, symbols: np.ndarray, last: np.ndarray, output_mask: np.ndarray
    ) -> None:
        """Store each prefix's final token in `last`, then backtrack to mark the output tokens."""
        state = 0
        for position, symbol in enumerate(symbols.tolist()):
            state = self._moves[state * self._n_symbols + symbol]
            token = self._longest.item(state)
            while (prev_position := position - self._length.item(token)) >= 0:
                if self._compatible[last.item(prev_position) * self._n_tokens + token]:
                    break
                token = self._shorter.item(token)
            last[position] = token
        while position >= 0:
            output_mask[position] = True
            position -= self._length.item(last.item(position))

    def _encode_in_lockstep(self, symbols, starts, ends, last, output_mask) -> None:
        """Vectorized `_encode_alone` that processes many sequences, one prefix length at a time."""
        positions = starts
        limits = ends
        states = np.zeros(len(starts), np.int64)
        for prefix_length in range(1, (ends - starts).max(initial=0) + 1):
            is_active = positions < limits
            positions = positions[is_active]
            limits = limits[is_active]
            states = self._moves.of_all(
                states[is_active] * self._n_symbols + symbols[positions]
            )
            pending, tokens = positions, self._longest[states]
            while len(pending):
                last[pending] = tokens
                has_predecessor = self._length[tokens] < prefix_length
                pending = pending[has_predecessor]
                tokens = tokens[has_predecessor]
                pair_keys = (
                    last[pending - self._length[tokens]] * self._n_tokens + tokens
                )
                is_incompatible = self._compatible.of_all(pair_keys) == 0
                pending = pending[is_incompatible]
                tokens = self._shorter[tokens[is_incompatible]]
            positions = positions + 1
        while (is_active := ends > starts).any():
            starts, ends = starts[is_active], ends[is_active]
            output_mask[ends - 1] = True
            ends = ends - self._length[last[ends - 1]]
