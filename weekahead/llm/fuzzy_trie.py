"""Fuzzy matching of words against lexicon terms within a bounded edit distance.

Each word has a bit-parallel Levenshtein automaton, stored as one bitmask per edit count: bit ``i``
is set if the word's first ``i`` characters match the current trie prefix within that many edits.
The automaton traverses the lexicon's trie and prunes a branch as soon as no state is active. The
traversal is vectorised over all words in a batch. An edit is an insertion, deletion, substitution
or transposition of adjacent characters.

See Wu and Manber, "Fast Text Searching Allowing Errors" (1992), and Schulz and Mihov, "Fast String
Correction with Levenshtein Automata" (2002).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekahead.llm.batches import (
    counts_to_offsets,
    expand_group_indices,
    get_bytes_and_offsets,
)

MAX_EDITS = 2

# Ensures that the automaton states of any word that can match a term fit in 32 bits.
MAX_TERM_CHARS = 28

_WORD_BATCH_SIZE = 1000


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 for up to 3 characters, 1 for up to 7, otherwise 2."""
    return min(len(term) // 4, MAX_EDITS)


class FuzzyTrie:
    """A trie of distinct terms, stored in level order so that a node's children are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_CHARS for term in terms):
            raise ValueError(f"A term must have from 1 to {MAX_TERM_CHARS} characters.")
        prefixes = {term[:size] for term in terms for size in range(1, len(term) + 1)}
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        code_points = np.array(
            [ord(prefix[-1:] or "\0") for prefix in prefixes], np.uint32
        )
        self._alphabet, self._letter = np.unique(code_points, return_inverse=True)
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.int64)
        self._n_children = np.bincount(parents, minlength=len(node_ids))
        self._first_child = counts_to_offsets(self._n_children) + 1

        # Per node, store its term index and the edit counts and word lengths its subtree allows.
        self._term = np.full(len(node_ids), -1)
        self._term_edits = np.array([allowed_edits(term) for term in terms], np.int64)
        self._edits_below = np.zeros(len(node_ids), np.uint8)
        self._lengths_below = np.zeros(len(node_ids), np.uint32)
        for term_idx, (term, edits) in enumerate(zip(terms, self._term_edits.tolist())):
            path = [node_ids[term[:size]] for size in range(len(term) + 1)]
            self._term[path[-1]] = term_idx
            self._edits_below[path] = np.maximum(self._edits_below[path], edits)
            self._lengths_below[path] |= (2 << (len(term) + edits)) - (
                1 << (len(term) - edits)
            )

    def matches(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, term index and edit distance of every match."""
        eligible = np.flatnonzero(
            pc.utf8_length(words).to_numpy() <= MAX_TERM_CHARS + MAX_EDITS
        )
        results = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(eligible), _WORD_BATCH_SIZE):
            batch_idx = eligible[start : start + _WORD_BATCH_SIZE]
            results += [
                np.stack([batch_idx[word_idx], *rest])
                for word_idx, *rest in self._walk(words.take(batch_idx))
            ]
        return tuple(np.concatenate(results, axis=1))

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a bitmask per (word, letter), with bit ``i + 1`` set if it is at position ``i``."""
        text = get_bytes_and_offsets(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        word_idx, position = expand_group_indices(lengths)
        letter_idx = np.minimum(
            np.searchsorted(self._alphabet, code_points), len(self._alphabet) - 1
        )
        bits = np.where(
            self._alphabet[letter_idx] == code_points, 2 << position, 0
        ).astype(np.uint32)
        masks = np.zeros(len(words) * len(self._alphabet), np.uint32)
        np.add.at(masks, word_idx * len(self._alphabet) + letter_idx, bits)
        return masks

    def _walk(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        masks = self._letter_masks(words, lengths)
        accept_bits = (1 << lengths).astype(np.uint32)
        word_idx = np.flatnonzero(accept_bits & self._lengths_below[0])
        node = np.zeros(len(word_idx), np.int64)
        states = [
            np.full(len(word_idx), (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        pending_swaps = [np.zeros(len(word_idx), np.uint32)] * MAX_EDITS
        while len(word_idx):
            parent, child_offset = expand_group_indices(self._n_children[node])
            word_idx, node = (
                word_idx[parent],
                self._first_child[node][parent] + child_offset,
            )
            match_mask = masks[word_idx * len(self._alphabet) + self._letter[node]]
            prev_states = [state[parent] for state in states]
            states = [(prev_states[0] << 1) & match_mask]
            for same_edits, fewer_edits, swap in zip(
                prev_states[1:], prev_states, pending_swaps
            ):
                edited = (
                    fewer_edits
                    | ((fewer_edits | states[-1]) << 1)
                    | (swap[parent] & (match_mask << 1))
                )
                states.append(((same_edits << 1) & match_mask) | edited)
            pending_swaps = [
                (fewer_edits << 2) & match_mask for fewer_edits in prev_states[:-1]
            ]

            accept_bit = accept_bits[word_idx]
            active_states = np.choose(self._edits_below[node], states) & (
                accept_bit | (accept_bit - 1)
            )
            active_idx = np.flatnonzero(
                (active_states != 0) & (accept_bit & self._lengths_below[node] != 0)
            )
            word_idx, node, states = (
                word_idx[active_idx],
                node[active_idx],
                [state[active_idx] for state in states],
            )
            pending_swaps = [swap[active_idx] for swap in pending_swaps]

            terminal_idx = np.flatnonzero(self._term[node] >= 0)
            term_idx = self._term[node[terminal_idx]]
            distance = sum(
                state[terminal_idx] & accept_bits[word_idx[terminal_idx]] == 0
                for state in states
            )
            is_match = distance <= self._term_edits[term_idx]
            yield word_idx[terminal_idx][is_match], term_idx[is_match], distance[
                is_match
            ]
