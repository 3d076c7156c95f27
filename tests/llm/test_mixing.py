import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from marketlake.llm.mixing import (
    WILDCARD,
    Mixture,
    compute_leaf_budgets,
    mix,
    mix_whole_documents,
)
from tests.helpers import explain_plan
from tests.llm.corpus import make_df, to_sorted_tuples

TOKEN_COUNTS_SCHEMA = "doc_id long, domain string, lang string, n_tokens long"
LEAVES_SCHEMA = "path array<string>, tokens long"


def compute_budgets(spark, tokens_by_leaf, mixture, budget):
    budgets_df = compute_leaf_budgets(
        make_df(spark, LEAVES_SCHEMA, list(tokens_by_leaf.items())), mixture, budget
    )
    return {tuple(path): tokens for path, tokens in budgets_df.collect()}


def test_redistributes_shortfall_to_siblings_before_ancestors(spark):
    tokens_by_leaf = {
        ("web", "en"): 1_000,
        ("web", "de"): 1_000,
        ("books", "en"): 290,
        ("books", "de"): 10,
    }
    mixture = Mixture(("domain", "lang"), {(WILDCARD, "en"): 3, ("web", "en"): 1})
    assert compute_budgets(spark, tokens_by_leaf, mixture, 400) == dict(
        zip(tokens_by_leaf, [100, 100, 190, 10])
    )
    assert compute_budgets(spark, tokens_by_leaf, mixture, 1_000) == dict(
        zip(tokens_by_leaf, [350, 350, 290, 10])
    )
    assert compute_budgets(spark, tokens_by_leaf, mixture, 9_999) == tokens_by_leaf


def test_allocates_large_budgets_without_precision_loss(spark):
    rng = random.Random(0)
    tokens_by_leaf = {
        (str(n),): rng.randrange(10 ** rng.randint(1, 15)) + 1 for n in range(40)
    }
    weights = {path: rng.randint(1, 900) for path in tokens_by_leaf}
    budget = sum(tokens_by_leaf.values()) // 2
    expected = {}
    remaining_budget = budget
    remaining_weight = sum(weights.values())
    for path in sorted(
        tokens_by_leaf, key=lambda path: Fraction(tokens_by_leaf[path], weights[path])
    ):
        expected[path] = min(
            tokens_by_leaf[path],
            Fraction(remaining_budget * weights[path], remaining_weight),
        )
        remaining_budget = remaining_budget - expected[path]
        remaining_weight = remaining_weight - weights[path]
    actual = compute_budgets(
        spark, tokens_by_leaf, Mixture(("source",), weights), budget
    )
    assert sum(actual.values()) == budget
    assert all(abs(actual[path] - expected[path]) < 1 for path in tokens_by_leaf)


def test_each_leaf_selects_contiguous_prefix_across_epochs(spark):
    rows = [(n, "web", "en", 1 + n % 50) for n in range(600)]
    rows += [(1_000 + n, None, None, 100) for n in range(10)] + [
        (1_000, None, None, 100)
    ]
    rows += [
        (2_000, "junk", "en", 500),
        (None, "web", "en", None),
        (2_001, "books", "en", 10**9),
    ]
    documents_df = make_df(spark, TOKEN_COUNTS_SCHEMA, rows).withColumns(
        {"path": lit("a"), "epoch": lit("b")}
    )
    mixture = Mixture(("domain", "lang"), {("junk",): 0}, max_epochs=3)

    mixed_df = mix(documents_df, mixture, 7_500)

    tokens_by_domain = Counter()
    ids_by_epoch = {0: [], 1: [], 2: []}
    for row in mixed_df.orderBy("token_start").collect():
        assert row.token_start == tokens_by_domain[row.domain] and row.path == "a"
        tokens_by_domain[row.domain] += row.tokens_taken
        assert row.tokens_taken == row.n_tokens or tokens_by_domain[row.domain] == 2_500
        if row.domain is None:
            ids_by_epoch[row.epoch].append(row.doc_id)
    assert tokens_by_domain == {"web": 2_500, None: 2_500, "books": 2_500}
    assert (
        ids_by_epoch[0] != ids_by_epoch[1]
        and sorted(ids_by_epoch[0]) == sorted(ids_by_epoch[1])
        and len(ids_by_epoch[2]) == 3
    )
    assert to_sorted_tuples(
        mix(documents_df.repartition(3), mixture, 7_500)
    ) == to_sorted_tuples(mixed_df)


def test_mix_whole_documents_matches_mix_without_shuffle(spark):
    rows = [(n, "web", "en", 1 + n % 50) for n in range(300)] + [
        (300, "web", "en", None)
    ]
    rows += [(None, None, None, 100)] * 20
    documents_df = make_df(spark, TOKEN_COUNTS_SCHEMA, rows).withColumns(
        {"serial": lit("a"), "end": lit("b")}
    )
    mixture = Mixture(("domain", "lang"), max_epochs=2)

    mixed_df = mix_whole_documents(documents_df, mixture, 5_100)

    assert ") Exchange" not in explain_plan(mixed_df)
    assert to_sorted_tuples(mixed_df) == to_sorted_tuples(
        mix(documents_df, mixture, 5_100).select(*documents_df.columns)
    )
    assert mixed_df.filter("doc_id IS NULL").count() == 26


@pytest.mark.parametrize("select", [mix, mix_whole_documents])
def test_empty_input_returns_empty_mixture(spark, select):
    assert select(
        make_df(spark, TOKEN_COUNTS_SCHEMA, []), Mixture(("domain", "lang"))
    ).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Mixture(("source",), {("web",): -1})
