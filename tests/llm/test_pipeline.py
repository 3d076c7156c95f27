from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from marketlake.storage import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_df, insulting, prose, write_tables

LABELS_SCHEMA = "doc_id long, toxic int"
CONFLICTING_COLUMNS = (
    "score",
    "threshold",
    "row",
    "document",
    "n_tokens",
    "domain",
    "epoch",
    "size",
    "label",
)


def test_pipeline_applies_every_stage_to_edge_case_documents(spark, tmp_path):
    rows = [
        (n, (prose if n % 5 else insulting)(n, 80, lang), lang, source)
        for n, (lang, source) in enumerate(
            [("aa", "src0")] * 250 + [("bb", "src17")] * 50
        )
    ]
    rows += [
        (300, None, None, None),
        (301, "", "aa", None),
        (302, "12 34", "aa", "src0"),
    ]
    rows += [
        (303, rows[1][1] + " ka", "aa", "src0"),
        rows[2],
        (None, prose(999, 30), None, None),
    ]
    rows += [(304, prose(304, 30_000), "aa", "src0")]
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(280)]
    )
    data_dir = write_tables(tmp_path, labels=labels_df)
    expected_dtypes = documents_df.dtypes
    id_counts = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == expected_dtypes
        documents_df = materialize(stage(spark, documents_df, data_dir), stage_name)
        per_document_df = (
            documents_df.filter("piece = 0")
            if stage_name == "packing"
            else documents_df
        )
        id_counts[stage_name] = Counter(
            row.doc_id for row in per_document_df.select("doc_id").collect()
        )

    assert Counter(row[0] for row in rows) - id_counts["toxicity"] == Counter(
        range(0, 300, 5)
    )
    assert id_counts["toxicity"] - id_counts["language"] == Counter([300, 301, 302])
    assert id_counts["language"] - id_counts["near_duplicates"] == Counter([2, 303])
    assert (
        id_counts["mixing"].keys() <= id_counts["near_duplicates"].keys()
        and id_counts["mixing"][299] == 2
    )
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=make_df(spark, DOCUMENTS_SCHEMA, []),
        labels=make_df(spark, LABELS_SCHEMA, []),
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
