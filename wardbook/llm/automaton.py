"""A generalised suffix automaton (Blumer et al., 1985) over word ids, stored in flat arrays.

The automaton is built incrementally with dictionaries and then frozen into arrays of about 60 bytes
per word. The frozen form is cheap to broadcast and lets NumPy match many segments of a text at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from wardbook.llm.buffers import (
    group_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# The id for out-of-vocabulary words, i.e. those that appear in no item.
UNKNOWN_WORD_ID = -1

_ROOT_STATE = 0
_NONE = -1
_WORD_BITS = 32
_LANE_WORDS = 64


class SuffixAutomaton:
    """Recognises every substring of every item, and reports matches of the items' *windows*.

    Word ids must be contiguous and start at 0. Each item has a width, and its windows are its word
    n-grams of that length. Identical windows share an id, and `widths[window_id]` is their length.
    """

    def __init__(self, items: Sequence[Sequence[int]], widths: Sequence[int]):
        builder = _AutomatonBuilder(items)
        self._links = np.array(builder.links, np.int32)
        self._longest = np.array(builder.longest, np.int32)
        self._keys, self._targets = builder.sorted_moves()

        postings = (
            (state, width, item_id)
            for item_id, (item, width) in enumerate(zip(items, widths))
            for state in set(builder.window_states(item, width))
        )
        postings = np.fromiter(postings, np.dtype((np.int32, 3)))
        states, window_widths, item_ids = postings[np.lexsort(postings.T[::-1])].T
        self._holders = item_ids.copy()
        self._holder_offsets = group_offsets(states, window_widths).astype(np.int32)
        self.widths = window_widths[self._holder_offsets[:-1]]
        self._first, self._next = self._chained(states[self._holder_offsets[:-1]])

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word's index and the window id for every window match in `words`."""
        states, match_lengths = self._longest_matches(words)
        positions = np.arange(len(words))
        window_ids = self._first[states]
        matches = [(positions[:0], window_ids[:0])]
        while (is_active := window_ids != _NONE).any():
            positions = positions[is_active]
            window_ids = window_ids[is_active]
            is_match = self.widths[window_ids] <= match_lengths[positions]
            matches.append((positions[is_match], window_ids[is_match]))
            window_ids = self._next[window_ids]
        return tuple(map(np.concatenate, zip(*matches)))

    def holder_counts(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the number of items that contain each window."""
        return self._holder_offsets[window_ids + 1] - self._holder_offsets[window_ids]

    def holders(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the ids of the items that contain each window, concatenated in input order."""
        return self._holders[
            concat_ranges(
                self._holder_offsets[window_ids], self.holder_counts(window_ids)
            )
        ]

    def _chained(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build a linked list per state of its own windows, followed by its suffix link's list.

        `states` holds the state of each window, in ascending order. Returns the first window of
        each state and the next pointer of each window.
        """
        bounds = group_offsets(states)
        heads = np.full(len(self._links), _NONE, np.int32)
        heads[states[bounds[:-1]]] = bounds[:-1]
        ancestors = np.where(
            heads == _NONE, np.maximum(self._links, _ROOT_STATE), np.arange(len(heads))
        )
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        heads = heads[ancestors]
        next_windows = np.arange(1, len(states) + 1, dtype=np.int32)
        next_windows[bounds[1:] - 1] = heads[self._links[states[bounds[:-1]]]]
        return heads, next_windows

    def _longest_matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest item substring that ends at each word.

        The input is split into lanes that advance in lockstep. Each lane overlaps the previous one
        enough to cover the widest window, so match lengths are exact at least up to that width.
        """
        overlap = min(int(self.widths.max(initial=1)) - 1, len(words))
        lane_length = max(_LANE_WORDS, overlap)
        starts = np.arange(0, len(words), lane_length)
        padded = np.pad(words, (overlap, lane_length), constant_values=UNKNOWN_WORD_ID)
        lanes = np.zeros((2, len(starts)), np.int64)
        results = np.empty((lane_length, *lanes.shape), np.int32)
        for step in range(overlap + lane_length):
            self._advance(*lanes, padded[starts + step])
            if step >= overlap:
                results[step - overlap] = lanes
        return (
            results[:, 0].T.ravel()[: len(words)],
            results[:, 1].T.ravel()[: len(words)],
        )

    def _advance(
        self, states: np.ndarray, match_lengths: np.ndarray, words: np.ndarray
    ) -> None:
        """Advance each lane in place by one word, following suffix links until a transition exists."""
        is_unknown = words == UNKNOWN_WORD_ID
        states[is_unknown], match_lengths[is_unknown] = _ROOT_STATE, 0
        pending = np.flatnonzero(~is_unknown)
        while len(pending):
            keys = states[pending] << _WORD_BITS | words[pending]
            transitions = np.searchsorted(self._keys, keys, "right") - 1
            has_transition = self._keys[transitions] == keys
            advanced = pending[has_transition]
            pending = pending[~has_transition]
            states[advanced] = self._targets[transitions[has_transition]]
            match_lengths[advanced] += 1
            states[pending] = self._links[states[pending]]
            match_lengths[pending] = self._longest[states[pending]]


class _AutomatonBuilder:
    """Builds the automaton online, tracking each state's transitions, suffix link and max length."""

    def __init__(self, items: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.longest = [_NONE], [0]
        for item in items:
            state = _ROOT_STATE
            for word in item:
                state = self._extend(state, word)

    def sorted_moves(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed (state, word) key and target state of each transition, sorted by key."""
        sources = offsets_to_segment_ids(
            lengths_to_offsets([len(transitions) for transitions in self.moves])
        )
        keys = sources << _WORD_BITS | np.fromiter(
            chain.from_iterable(self.moves), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, self.moves)), np.int32
        )
        order = np.argsort(keys)
        return keys[order], targets[order]

    def window_states(self, item: Sequence[int], width: int) -> Iterator[int]:
        state = _ROOT_STATE
        for prefix_length, word in enumerate(item, 1):
            state = self.moves[state][word]
            while self.longest[self.links[state]] >= width:
                state = self.links[state]
            if prefix_length >= width:
                yield state

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._solid_target(last, word)
        new_state = self._add_state({}, _ROOT_STATE, self.longest[last] + 1)
        state = last
        while state != _NONE and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state != _NONE:
            self.links[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state whose longest string is that of `state` plus `word`, cloning if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        transitions = dict(self.moves[target])
        link = self.links[target]
        self.links[target] = clone = self._add_state(
            transitions, link, self.longest[state] + 1
        )
        while state != _NONE and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.longest.append(max_length)
        return len(self.moves) - 1
