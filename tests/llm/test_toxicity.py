import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from marketlake.llm import convnet
from marketlake.llm.sampling import sample_texts
from marketlake.llm.toxicity import calibrate, fit_filter
from tests.helpers import explain_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TOXIC_WORDS,
    make_df,
    insulting,
    prose,
    to_sorted_tuples,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def trained(spark):
    rows = [
        (n, (prose if n % 5 else insulting)(n, 60), "aa", "web") for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
    ]
    documents = make_df(spark, DOCUMENTS_SCHEMA, [*rows, (400, None, None, None)])
    return fit_filter(
        documents, make_df(spark, LABELS_SCHEMA, labels), default_threshold=0.3
    )


def test_classifies_unseen_documents(spark, trained):
    rows = [
        (n, (prose if n % 2 else insulting)(n, 200), "aa", "web")
        for n in range(1_000, 1_200)
    ]
    scored = trained.judge(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert to_sorted_tuples(scored.select("doc_id", "flagged")) == [
        (n, n % 2 == 0) for n, *_ in rows
    ]


def test_scores_all_edge_case_rows(spark, trained):
    long_text = prose(1, 200_000)
    text_with_toxic_suffix = f"{long_text} “{TOXIC_WORDS[0].upper()}”"
    rows = [
        (1, None, "aa"),
        (2, "", None),
        (3, long_text, "zz"),
        (4, text_with_toxic_suffix, "aa"),
    ]
    rows += [(None, TOXIC_WORDS[1], None)] * 2
    documents = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"score": lit("x"), "row": lit(7)}
    )

    scored = sorted(trained.judge(documents).collect(), key=lambda row: row.doc_id or 9)

    assert [row.flagged for row in scored] == [False, False, False, True, True, True]
    assert scored[0].score == scored[1].score and all(
        0 <= row.score <= 1 for row in scored
    )
    assert scored[2].threshold == 0.3
    clean_documents = trained.keep_clean(documents)
    assert to_sorted_tuples(clean_documents) == to_sorted_tuples(
        documents.filter("doc_id < 4")
    )
    assert explain_plan(trained.keep_clean(documents)).count(") ArrowEvalPython") == 1


def test_wide_conv_filters_capture_word_order():
    phrases = ["not nice", "nice not"]
    texts = pa.array(
        [f"{prose(n, 3)} {phrases[n % 2]} {prose(-n, 3)}" for n in range(1_200)]
    )
    labels = 1 - np.arange(1_200) % 2
    model = convnet.train(
        texts[:1_000], labels[:1_000], convnet.ConvNetSettings(steps=1_000)
    )
    assert ((model.predict(texts[1_000:]) > 0.5) == labels[1_000:]).mean() > 0.95


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("aa", 0, 0.55),
        ("aa", 1, 0.9),
        ("bb", 0, 0.01),
        ("bb", 1, 0.125),
        (None, 1, 0.5),
    ] * 30
    scored = make_df(
        spark, "lang string, label int, score double", rows + [("rare", 1, 0.1)]
    )
    assert to_sorted_tuples(calibrate(scored, 0.3)) == [("aa", 0.56), ("bb", 0.12)]


def test_sample_is_bounded_and_deterministic(spark):
    rows = [(n, n % 2, prose(n if n % 3 else 0, 20)) for n in range(600)] + [
        (600, 1, "x" * 9_000)
    ]
    examples = make_df(spark, "id long, label int, text string", rows)
    sample = to_sorted_tuples(sample_texts(examples, lit(4_000)))
    assert sample == to_sorted_tuples(sample_texts(examples.repartition(5), lit(4_000)))
    for label in (0, 1):
        assert (
            1_500
            < sum(len(text) for row_label, text, _ in sample if row_label == label)
            <= 4_000
        )


@pytest.mark.parametrize("rows", [[], [(1, TOXIC_WORDS[0], "aa", "web")]])
def test_nothing_is_flagged_without_labels(spark, rows):
    documents = make_df(spark, DOCUMENTS_SCHEMA, rows)
    untrained = fit_filter(
        documents, make_df(spark, LABELS_SCHEMA, []), default_threshold=0.3
    )
    assert to_sorted_tuples(untrained.keep_clean(documents)) == rows
