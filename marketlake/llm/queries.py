"""Corpus operators as full-table ``name(spark, data_dir)`` queries, configured by ``recipe``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, regexp_extract

from marketlake.llm import (
    capture_index,
    exact_search,
    extraction,
    jaccard,
    language,
    mixing,
    neighbours,
    packing,
    recipe,
    reputation,
    toxicity,
    warc,
)
from marketlake.llm.recipe import read_table
from marketlake.llm.sampling import in_fold
from marketlake.llm.tokens import read_vocabulary
from marketlake.llm.urls import extract_path
from marketlake.operators.joins import balanced_join
from marketlake.operators.shaping import repartition_small_input
from marketlake.storage import Location, materialize, new_scratch_location

# Pages have no timestamp column, so all are archived with the same crawl timestamp.
_CRAWLED_AT = "2025-01-01 00:00:00"


def pattern_packing(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence and offset."""
    documents = read_table(spark, data_dir, "documents")
    vocabulary = read_vocabulary(recipe.TOKENIZER_FILE)
    return packing.pack_documents(
        documents, vocabulary, recipe.SEQUENCE_TOKENS, recipe.EOS_TOKEN_ID
    )


def posting_list_neighbours(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, tuned to a recall of 0.95."""
    vectors = neighbours.prepare_vectors(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("id") % 20 == 0)
    index = neighbours.build_index(vectors)
    return index.search(queries, 20, index.tune(queries, 20, recall=0.95))


def toxicity_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Score each document's toxicity with a model trained without labels from the 25% holdout.

    ``predicted`` uses a global threshold, while ``flagged`` uses a per-language threshold.
    """
    documents = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    scored = toxicity.fit_filter(
        documents, train_labels, recipe.TOXICITY_THRESHOLD
    ).judge(documents)
    predicted = (
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", _is_held_out(), "score", predicted, "threshold", "flagged"
    )


def hierarchical_mixture(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Sample a mixture with as many tokens as the corpus, with one row per document occurrence."""
    documents = repartition_small_input(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    return mixing.mix(recipe.prepare_for_mixing(documents), recipe.MIXTURE)


def exact_top_matches(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find the top five matches for every fiftieth embedding by integer inner product.

    Embeddings are quantised in steps of 1/256.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    quantised = materialize(exact_search.quantise(embeddings, 256), "quantised")
    return exact_search.find_top_matches(
        quantised.filter(col("id") % 50 == 0), quantised, 5
    )


def main_texts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_small_input(read_table(spark, data_dir, "pages"), "page_id")
    return extraction.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def language_predictions(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Predict each document's language with an identifier fitted without the 25% holdout."""
    documents = read_table(spark, data_dir, "documents")
    identifier = language.fit_identifier(documents.filter(~_is_held_out()))
    predictions = identifier.identify(repartition_small_input(documents, "doc_id"))
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def archived_captures(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Archive every page, read the archives back, and list each capture with its index entry."""
    pages = read_table(spark, data_dir, "pages")
    crawled_at = lit(_CRAWLED_AT).cast("timestamp_ntz")
    manifest = warc.write_archives(
        pages, new_scratch_location(spark, "archives"), crawled_at
    )
    captures = materialize(
        warc.digest_payloads(warc.read_archives(manifest)), "captures"
    )
    return warc.resolve_revisits(capture_index.merge_index(captures)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "index_position",
        "capture_number",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.find_duplicate_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Classify each page using the URL rules, falling back to host reputation.

    The first number that starts a path segment is the page's document id. A page is bad if any label
    marks that document as toxic or low quality. Labels are aggregated so each page counts once.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(extract_path("url"), r"/(\d+)", 1).try_cast("long")
    is_bad = (col("toxic") == 1) | (col("quality") == 0)
    grouped_labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    doc_labels = grouped_labels.agg(bool_or(is_bad).alias("bad"))
    labelled_pages = balanced_join(
        pages.withColumn("doc_id", doc_id), doc_labels, ["doc_id"]
    )
    classified = reputation.classify_urls(
        pages, reputation.fit_reputation(labelled_pages), recipe.URL_RULES
    )
    return classified.drop("url")


def _is_held_out() -> Column:
    return in_fold("doc_id", 2, 4).alias("held_out")
