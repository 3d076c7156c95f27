"""Compute token ids and token counts using a Hugging Face ``tokenizers`` file."""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from marketlake.llm.arrays import (
    from_byte_buffer,
    counts_to_offsets,
    chunk_by_bytes,
    to_byte_buffer,
    span_indices,
)
from marketlake.llm.words import SPACE, sanitise_text

CHUNK_BYTES = 4 * 2**20
_WORD_CACHE_SIZE = 1_000_000
_JOINED_BYTES = 2**14
# Longer words may exceed the limits of tiktoken's regex engine.
_MAX_FAST_WORD_LENGTH = 2**16

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Mask of the bytes that can start a whitespace character in UTF-8.
_MAY_BE_WHITESPACE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's ``definition``, in a serialisable form that can be sent to executors.

    For a plain byte-level BPE, ``ranks`` maps token bytes to ids. ``added`` holds the added tokens.
    """

    definition: str
    ranks: dict[bytes, int] | None
    added: dict[str, int]


def read_vocabulary(name: str, folder: str | os.PathLike | None = None) -> Vocabulary:
    """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs access to the file.
    """
    definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    config = json.loads(definition)
    added_tokens = {
        token["content"]: token["id"] for token in config.get("added_tokens", [])
    }
    if not (
        _splits_before_words(config)
        and _ids_match_merge_order(definition, config, added_tokens)
    ):
        return Vocabulary(definition, None, added_tokens)
    # The file encodes unprintable bytes as code points starting at 256.
    unprintable = [*range(SPACE + 1), *range(127, 161), 173]
    code_point_to_byte = dict(enumerate(unprintable, 256))
    tokens = config["model"]["vocab"].items()
    ranks = {
        text.translate(code_point_to_byte).encode("latin-1"): token_id
        for text, token_id in tokens
        if text not in added_tokens
    }
    return Vocabulary(definition, ranks, added_tokens)


def token_count(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the full text, or 0 for null."""

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            counts = [
                encoder.encode(texts[chunk])[1]
                for chunk in chunk_by_bytes(texts, CHUNK_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return count(sanitise_text(text))


class Encoder:
    """Encodes text to the tokenizer's exact ids, with no added special tokens, truncation or padding.

    A plain byte-level BPE never merges across the space before a word. For such tokenizers, each
    distinct word is encoded once with tiktoken and cached, which is ten times faster.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._engines: dict[bool, Callable[[str], list[int]]] = {}
        token_to_id = vocabulary.added | (vocabulary.ranks or {})
        self._token_bytes = np.zeros(max(token_to_id.values(), default=0) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._vocabulary.ranks is None:
            return self._encode_each(texts)
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_boundary[spaces[~_MAY_BE_WHITESPACE[data[spaces + 1]]]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        slots = self._slots(words.dictionary)[words.indices.to_numpy()]
        counts = self._counts[slots]
        ids = self._ids[span_indices(counts_to_offsets(self._counts)[slots], counts)]
        return ids, np.diff(
            counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._counts = np.empty(0, "<u4"), np.empty(0, np.int64)

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Return the cache slot of each of the distinct ``words``, encoding any cache misses."""
        if len(self._words) > _WORD_CACHE_SIZE or len(self._ids) > 8 * _WORD_CACHE_SIZE:
            self._forget()
        slots = np.full(len(words), -1)
        matches = pc.index_in(self._words, words)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        data, offsets = to_byte_buffer(words)
        second_byte = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        joinable = (data[offsets[:-1]] == SPACE) & ~_MAY_BE_WHITESPACE[second_byte]
        for mask, encode in (
            (joinable, self._encode_joined),
            (~joinable, self._encode_each),
        ):
            misses = np.flatnonzero(mask & (slots < 0))
            ids, counts = encode(words.take(misses))
            slots[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids, self._counts = np.append(self._ids, ids), np.append(
                self._counts, counts
            )
        return slots

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks and recover per-word counts from byte offsets."""
        data, offsets = to_byte_buffer(words)
        boundaries = [
            0,
            *(chunk.stop for chunk in chunk_by_bytes(words, _JOINED_BYTES)),
        ]
        ids, _ = self._encode_each(from_byte_buffer(data, offsets[boundaries]))
        return ids, np.diff(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_pylist()
        encoded = [np.array(self._encode_one(text), "<u4") for text in strings]
        return np.concatenate([np.empty(0, "<u4"), *encoded]), np.fromiter(
            map(len, encoded), np.int64
        )

    def _encode_one(self, text: str) -> list[int]:
        use_fast = (
            self._vocabulary.ranks is not None and len(text) <= _MAX_FAST_WORD_LENGTH
        )
        if use_fast not in self._engines:
            self._engines[use_fast] = (
                _build_tiktoken_encoder if use_fast else _build_hf_encoder
            )(self._vocabulary)
        return self._engines[use_fast](text)


def _build_hf_encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _build_tiktoken_encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    encoding = tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens=vocabulary.added,
    )
    return lambda text: encoding.encode(text, allowed_special="all")


def _splits_before_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            and not any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config.get("added_tokens", [])
        )
    )


def _ids_match_merge_order(
    definition: str, config: dict, added_tokens: dict[str, int]
) -> bool:
    """Check whether merging pairs by lowest token id is equivalent to applying the merge list.

    This holds if ids increase along the merge list and every token's bytes encode to that token.
    """
    if config["model"]["type"] != "BPE" or config["model"].get("dropout"):
        return False
    vocab = config["model"]["vocab"]
    model = Tokenizer.from_str(definition).model
    merge_ids = [
        vocab.get("".join(pair).replace(" ", ""), -1)
        for pair in config["model"]["merges"]
    ]
    return merge_ids == sorted(set(merge_ids)) and all(
        text in added_tokens
        or [token.id for token in model.tokenize(text)] == [token_id]
        for text, token_id in vocab.items()
    )
