"""Cross-parsing: greedily split texts into the longest phrases found in a sample text.

The phrase count estimates the cross entropy between a text and the sample (Ziv and Merhav, 1993).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from marketlake.llm.arrays import run_ids, run_positions
from marketlake.llm.words import SPACE, normalise_letters

# Parsing is vectorised across blocks of this many bytes. Phrases cannot span block boundaries.
BLOCK_BYTES = 256
_FILLER, _UNKNOWN = 0, 1


@dataclass(frozen=True)
class PhraseCounter:
    """A sample's suffix automaton, with added transitions that start a new phrase on a mismatch.

    ``moves[state, column]`` is the transition table, and ``columns`` maps bytes to its columns.
    The first states, one per column, indicate that the current byte started a phrase. They are
    followed by the idle state, which is outside any phrase.
    """

    moves: np.ndarray
    columns: bytes
    bits_per_phrase: float

    @classmethod
    def of(cls, sample: bytes) -> "PhraseCounter":
        alphabet = {byte: column for column, byte in enumerate(sorted(set(sample)), 2)}
        columns = bytes(
            [_FILLER, *(alphabet.get(byte, _UNKNOWN) for byte in range(1, 256))]
        )
        edges = build_suffix_automaton(sample.translate(columns))
        idle_state = width = len(alphabet) + 2
        num_states = width + len(edges)
        transitions = np.tile(
            np.arange(width, dtype=np.min_scalar_type(num_states)), (num_states, 1)
        )
        transitions[:, _FILLER] = idle_state
        for state, out_edges in enumerate(edges[1:], idle_state + 1):
            for column, target in out_edges.items():
                transitions[state, column] = idle_state + target
        for column, target in edges[0].items():
            transitions[column] = transitions[idle_state + target]
        # A phrase is encoded as an offset into the sample or as one literal byte. This cost makes
        # counts comparable across samples of different lengths.
        return cls(transitions, columns, math.log2(len(sample) + 256))

    def count(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of ``blocks``."""
        width = self.moves.shape[1]
        transitions = self.moves.ravel()
        symbols = np.frombuffer(blocks.tobytes().translate(self.columns), np.uint8)
        states = np.full(blocks.shape[1], width, transitions.dtype)
        flat_indices = np.empty(len(states), np.intp)
        phrase_counts = np.zeros(len(states), np.uint16)
        for symbol_row in symbols.reshape(blocks.shape):
            np.multiply(states, width, out=flat_indices, dtype=np.intp)
            flat_indices += symbol_row
            transitions.take(flat_indices, out=states, mode="clip")
            phrase_counts += states < width
        return phrase_counts


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the suffix automaton's edges. Paths from state 0 match the sample's substrings."""
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse word separators to one space, returning bytes and offsets."""
    data, offsets = normalise_letters(texts)
    follows_boundary = np.append(True, data == SPACE)
    follows_boundary[offsets] = True
    is_extra_space = (data == SPACE) & follows_boundary[:-1]
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def split_into_blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised texts as padded blocks, one per column, and each block's text index."""
    data, offsets = normalise(texts)
    block_counts = -(-np.diff(offsets) // BLOCK_BYTES)
    text_indices = run_ids(block_counts)
    starts = offsets[text_indices] + run_positions(block_counts) * BLOCK_BYTES
    blocks = sliding_window_view(np.pad(data, (0, BLOCK_BYTES)), BLOCK_BYTES)[starts]
    lengths = offsets[text_indices + 1] - starts
    partial_rows = np.flatnonzero(lengths < BLOCK_BYTES)
    blocks[partial_rows] = np.where(
        np.arange(BLOCK_BYTES) < lengths[partial_rows, None],
        blocks[partial_rows],
        _FILLER,
    )
    return np.ascontiguousarray(blocks.T), text_indices
