import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    col,
    countDistinct,
    lit,
    regexp_extract,
    regexp_replace,
)

from marketlake.llm import neighbours, queries, statements
from marketlake.llm.__main__ import main
from marketlake.llm.recipe import read_table
from tests.compare import assert_same_table
from tests.llm.corpus import make_df, write_tables


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_top_matches, statements.EXACT_TOP_MATCHES_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.archived_captures, statements.ARCHIVED_PAYLOADS_SQL),
        (queries.url_verdicts, statements.MATCHING_URL_RULES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    expected = connection.sql(statement).to_arrow_table()
    assert_same_table(
        query(spark, data_dir).select(*expected.column_names).toArrow(), expected
    )


def test_duplicate_labels_count_once_in_host_bad_rate(
    spark, tmp_path, nothing_is_small
):
    urls = [(n, f"http://a.example/{n}") for n in (1, 2)]
    labels = [(1, 1, 1)] * 50 + [(1, 1, 0), (2, 1, 0), (None, 0, 1)]
    data_dir = write_tables(
        tmp_path,
        pages=make_df(spark, "page_id long, url string", urls),
        labels=make_df(spark, "doc_id long, quality int, toxic int", labels),
    )
    verdicts = (
        queries.url_verdicts(spark, data_dir).select("verdict", "bad_rate").collect()
    )
    assert verdicts == [("allow", pytest.approx(0.5))] * 2


def test_detects_held_out_toxic_documents(spark, data_root):
    labels = read_table(spark, data_root / "sf0.1", "labels")
    held_out = queries.toxicity_scores(spark, data_root / "sf0.1").filter("held_out")
    scored = held_out.join(labels, "doc_id")
    positive_rates = dict(scored.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.02


def test_identifies_language_of_held_out_documents(spark, data_root):
    documents = read_table(spark, data_root / "sf0.01", "documents")
    predictions = queries.language_predictions(spark, data_root / "sf0.01").filter(
        "held_out"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    assert predictions.join(documents, "doc_id").agg(avg(is_correct)).first()[0] > 0.98


def test_approximate_neighbours_meet_recall_target(spark, data_root):
    vectors = neighbours.prepare_vectors(
        read_table(spark, data_root / "sf0.1", "embeddings")
    )
    exact = neighbours.find_exact_neighbours(vectors.filter("id % 20 = 0"), vectors, 20)
    approximate = queries.posting_list_neighbours(spark, data_root / "sf0.1")
    assert neighbours.measure_recall(approximate, exact) >= 0.9


def test_main_texts_match_article_content(spark, data_root):
    article_html = regexp_extract("html", "(?s)<article>(.*)</article>", 1)
    lines = regexp_replace(
        regexp_replace(article_html, r"\s+", " "), "( ?<[^>]*> ?)+", "\n"
    )
    plain_text = regexp_replace(regexp_replace(lines, "&quot;?", '"'), "&amp;?", "&")
    pages = read_table(spark, data_root / "sf0.1", "pages")
    expected = pages.select("page_id", btrim(plain_text, lit("\n")).alias("text"))
    actual = queries.main_texts(spark, data_root / "sf0.1").select("page_id", "text")
    assert_same_table(actual.toArrow(), expected.toArrow())


def test_mixture_token_shares_match_domain_weights(spark, data_root):
    mixture = queries.hierarchical_mixture(spark, data_root / "sf0.01")
    tokens = dict(mixture.groupBy("domain").sum("tokens_taken").collect())
    shares = {
        domain: round(100 * n / sum(tokens.values()), 2) for domain, n in tokens.items()
    }
    assert shares == {"web": 45, "forums": 15, "news": 20, "books": 20}


def test_cli_packs_corpus_with_minimal_padding(spark, data_root, tmp_path):
    main(
        [
            "pattern_packing",
            "--input",
            f"{data_root}/sf0.01",
            "--output",
            f"{tmp_path}/seats",
        ]
    )
    packed = spark.read.parquet(f"{tmp_path}/seats")
    num_tokens, num_sequences = packed.agg(
        F.sum("length"), countDistinct("sequence_id")
    ).first()
    assert num_tokens / 1024 <= num_sequences < 1.01 * num_tokens / 1024
