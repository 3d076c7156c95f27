import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from marketlake.llm.jaccard import (
    choose_boundary,
    find_duplicate_groups,
    deduplicate_documents,
)
from marketlake.llm.shingles import count_postings, hash_shingles
from tests.llm.corpus import make_df, prose, to_sorted_tuples

TEXTS_SCHEMA = "doc_id long, text string"


def shingles(text, shingle_size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def brute_force_clusters(texts, shingle_size, threshold):
    shingle_sets, roots = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in enumerate(roots)
    ]


def generate_near_duplicates(seed):
    """Generate texts of varied length, with chained edits straddling any similarity threshold."""
    rng = random.Random(seed)
    sizes = (1, 2, 4, 5, 6, 8, 9, 13, 20, 45, 90, 200)
    texts = [prose(seed + size, size).split() for size in sizes]
    for _ in range(350):
        tokens = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.choice([0, len(tokens), rng.randint(0, len(tokens))])
            tokens[position : position + rng.randrange(2)] = rng.choices(
                "ABCdefgh", k=rng.randrange(3)
            )
        texts.append(tokens)
    rng.shuffle(texts)
    return [rng.choice([" ", "\t\n"]).join(tokens) for tokens in texts] + [
        None,
        "",
        " \r",
    ]


@pytest.mark.parametrize(
    ("words", "threshold", "boundary", "tile"),
    [
        (5, 0.8, None, 2**18),
        (5, 0.8, 0, 1_500),
        (2, 0.8, 1_000, 2**18),
        (1, 0.5, 9, 3_000),
    ],
)
def test_duplicate_groups_match_brute_force(spark, words, threshold, boundary, tile):
    texts = generate_near_duplicates(tile + words)
    documents_df = make_df(spark, TEXTS_SCHEMA, list(enumerate(texts)))
    groups_df = find_duplicate_groups(documents_df, words, threshold, boundary, tile)
    assert to_sorted_tuples(groups_df) == brute_force_clusters(texts, words, threshold)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAéÉ \t\v\0\xa0", "longlonglong"])).map("".join)
    )
)
def test_hashing_preserves_shingle_overlap(texts):
    hashes, text_indices = hash_shingles(pa.array(texts, pa.string()), 2)
    hash_sets = [set(hashes[text_indices == i].tolist()) for i in range(len(texts))]
    shingle_sets = [shingles(text, 2) for text in texts]
    expected_overlaps = [
        len(left & right) for left in shingle_sets for right in shingle_sets
    ]
    assert [
        len(left & right) for left in hash_sets for right in hash_sets
    ] == expected_overlaps


def test_count_postings_emits_frequent_shingles_early():
    hashes = np.random.default_rng(0).zipf(1.5, 5_000).astype(np.uint64)
    blocks = zip(np.split(np.arange(5_000), 50), np.split(hashes, 50))
    output_blocks = list(count_postings(blocks, held_postings=450, crowded_at=40))
    ids, _, frequencies = map(np.concatenate, zip(*output_blocks))
    counts = Counter(hashes.tolist())
    expected = [min(counts[shingle_hash], 40) for shingle_hash in hashes.tolist()]
    assert frequencies[np.argsort(ids)].tolist() == expected
    assert len(output_blocks[-1][0]) < 2_000


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(list_length):
        rows = [
            (size, list(range(size)), list_length * (size // 5 + 1))
            for size in (3, 30, 3_000)
        ]
        sets_df = make_df(
            spark, "size long, tokens array<long>, list_entries long", rows
        )
        return choose_boundary(sets_df, Fraction(4, 5))

    assert (compute_boundary(2), compute_boundary(60_000)) == (4, 31)


def test_deduplication_handles_edge_cases_and_exact_threshold(spark, nothing_is_small):
    long_text = " ".join(map(str, range(150_000)))
    rows = [
        (-5, "a b c d e f g h"),
        (2, "A B C D E F G H i"),
        (3, "a b c d e f g"),
        (None, "a b"),
    ]
    rows += [
        (4, long_text),
        (5, f"{long_text} more"),
        *[(6, "x"), (7, "x")] * 2,
        (8, None),
        (9, None),
    ]
    documents_df = make_df(spark, TEXTS_SCHEMA, rows).withColumns(
        {"size": lit(1), "row": lit("clash")}
    )
    assert to_sorted_tuples(find_duplicate_groups(documents_df)) == [
        (None, None, None),
        (-5, 4, -5),
        (2, 5, -5),
        (3, 3, 3),
        (4, 149_996, 4),
        (5, 149_997, 4),
        (6, 1, 6),
        (6, 1, 6),
        (7, 1, 6),
        (7, 1, 6),
        (8, 0, 8),
        (9, 0, 9),
    ]
    deduplicated_df = deduplicate_documents(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == [
        (n,) for n in (None, -5, 3, 4, 6, 8, 9)
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(make_df(spark, TEXTS_SCHEMA, [])).isEmpty()
