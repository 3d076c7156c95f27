import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from marketlake.llm import patterns, recipe
from marketlake.llm.packing import assemble_sequences, pack_documents, pack_pieces
from marketlake.llm.tokens import Encoder, read_vocabulary
from tests.llm.corpus import make_df, sort_rows, prose, to_sorted_tuples

EDGE_CASE_STRINGS = [*" \n\xa0\u3000\x85\0aé語😀7!", "  ", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[recipe.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    vocabulary = read_vocabulary(request.param)
    return Encoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids, token_counts = encoder.encode(pa.array(texts, pa.string()))
    assert token_counts.tolist() == list(map(len, expected))
    assert token_ids.tolist() == sum(expected, [])


def test_encoder_matches_reference_on_unicode_scripts_and_long_words(encoders):
    encoder, tokenizer = encoders
    code_points = [*range(0x3400), *range(0xA000, 0xAC00), *range(0xF900, 0x20000, 3)]
    texts = [
        "".join(f" a{chr(code_point)}'s" for code_point in code_points),
        "ab" * 40_000,
        " " * 70_000,
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert np.array_equal(encoder.encode(pa.array(texts))[0], sum(expected, []))


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 300, 10**10]), min_size=1, max_size=40))
def test_packing_plan_assigns_each_piece_exactly_once(counts):
    assigned_counts = Counter()
    for pattern, repeats in patterns.plan_sequences(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(pattern.elements()) <= len(counts)
        assigned_counts.update(
            {size: count * repeats for size, count in pattern.items()}
        )
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


@pytest.mark.parametrize("seed", range(3))
def test_fit_repeats_satisfies_optimality_conditions(seed):
    histogram = np.append(
        0, np.random.default_rng(seed).integers(1, 10_000, 48)
    ).astype(float)
    full_patterns = patterns.enumerate_full_patterns(histogram > 0)
    matrix = np.array(
        [np.bincount(sizes, minlength=49)[1:] for sizes in full_patterns]
    ).T
    repeats = patterns.fit_repeats(full_patterns, histogram)
    negative_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert repeats.min() >= 0 and negative_gradient.max() < 0.11
    assert np.abs(negative_gradient[repeats > 0]).max() < 1e-6


def test_pattern_packing_uses_fewer_sequences_than_greedy_best_fit():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert patterns.sequence_count(patterns.pack_best_fit(histogram)) == 700
    assert patterns.sequence_count(patterns.plan_sequences(histogram)) == 600


def assert_no_gaps(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in to_sorted_tuples(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_packing_round_trips_document_tokens(spark):
    rows = [(doc_id, prose(doc_id, doc_id % 40)) for doc_id in range(200)]
    rows += [
        (200, None),
        (201, "a" + " a" * 62),
        (202, "a" + " a" * 63),
        (203, prose(1, 20_000)),
    ]
    rows += [rows[7], (None, "no id")]
    vocabulary = read_vocabulary(recipe.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        end_offsets = range(len(token_ids), 0, -64)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            checksum = zlib.crc32(np.array(token_ids[start:end], "<u4"))
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    checksum,
                    token_ids[start:end],
                )
            )
    documents_df = make_df(spark, "doc_id long, text string", rows).withColumn(
        "length", lit("clash")
    )

    packed_df = pack_documents(
        documents_df, vocabulary, 64, end_id=2, with_ids=True
    ).cache()

    assert to_sorted_tuples(packed_df.drop("sequence_id", "offset")) == sort_rows(
        expected
    )
    sequence_lengths = assert_no_gaps(packed_df, 64)
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 64 * 1.01
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert sequences[row.sequence_id][row.offset :][: row.length] == row.ids


def test_packs_long_sequences_with_quantized_lengths(spark):
    lengths = [4_099, 1, 1, *[3_000, 1_000, 700, 333] * 30]
    rows = [(doc_id, 0, length, "clash") for doc_id, length in enumerate(lengths)]
    pieces_df = make_df(spark, "doc_id long, piece int, length long, size string", rows)
    packed_df = pack_pieces(pieces_df, 4_099)
    assert len(assert_no_gaps(packed_df, 4_099)) <= 40
    assert to_sorted_tuples(packed_df.drop("sequence_id", "offset")) == rows


def test_empty_input_returns_no_pieces(spark):
    documents_df = make_df(spark, "doc_id long, text string", [])
    assert pack_documents(
        documents_df, read_vocabulary(recipe.TOKENIZER_FILE), 64, 2
    ).isEmpty()
