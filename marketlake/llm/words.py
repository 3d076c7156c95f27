"""Vectorised word tokenisation and hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from marketlake.llm.arrays import (
    counts_to_offsets,
    run_positions,
    to_byte_buffer,
    mix64,
)

SPACE = ord(" ")
_ASCII_NON_LETTERS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def sanitise_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as tasks expect."""
    return coalesce(make_valid_utf8(column), lit(""))


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts as byte spans of ``data``, with each text's word count."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def leading(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to the first eight bytes of each span into one integer."""
        unaligned = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return unaligned[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(self.leading(self.starts, self.lengths))
        long_word_idx = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        offsets = 8 * (run_positions(extra_chunk_counts) + 1)
        chunk_hashes = mix64(
            self.leading(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            )
        )
        positional_hashes = mix64(chunk_hashes + offsets.astype(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(
            positional_hashes, counts_to_offsets(extra_chunk_counts)[:-1]
        )
        return mix64(hashes + self.lengths.astype(np.uint64))


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Tokenise on ASCII whitespace, lowercasing only A-Z."""
    return _split_words(*_replace_separators(texts, string.whitespace.encode()))


def split_on_non_letters(texts: pa.Array) -> WordSpans:
    """Tokenise into lowercased runs of Unicode letters."""
    return _split_words(*normalise_letters(texts))


def normalise_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, replace non-letters with spaces, and return UTF-8 bytes and offsets."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " "
    )
    return _replace_separators(normalised, _ASCII_NON_LETTERS)


def _replace_separators(
    texts: pa.Array, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    return np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets


def _split_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    data = np.concatenate((data, np.full(8, SPACE, np.uint8)))
    in_word = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(
        data, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))
    )
