"""Corpus table helpers and configuration for the built-in jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from marketlake.llm.memory import use_small_batches
from marketlake.llm.mixing import WILDCARD, Mixture
from marketlake.llm.reputation import Rule
from marketlake.llm.tokens import read_vocabulary, token_count
from marketlake.sources.inputs import get_input_path
from marketlake.storage import Location

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2

TOXICITY_THRESHOLD = 0.3
# With four languages, a text that matches all of them equally scores 0.25.
MIN_LANGUAGE_SCORE = 0.4

# Sources not listed here default to the "web" domain.
DOMAINS = {
    "forums": ("src10", "src11", "src12", "src13"),
    "news": ("src14", "src15", "src16"),
    "books": ("src17", "src18", "src19"),
}
MIXTURE = Mixture(
    levels=("domain", "lang", "source"),
    weights={
        ("web",): 45,
        ("forums",): 15,
        ("news",): 20,
        ("books",): 20,
        (WILDCARD, "en"): 3,
        (WILDCARD, WILDCARD, "src0"): 3,
    },
    max_epochs=2,
)

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: Location, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(get_input_path(data_dir, table_name))


def prepare_for_mixing(documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Select the document id, hierarchy levels and token count required by ``MIXTURE``."""
    use_small_batches(documents.sparkSession)
    domain = lit("web")
    for name, sources in DOMAINS.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    length_with_eos = token_count("text", read_vocabulary(TOKENIZER_FILE)) + 1
    return documents.select(
        *passthrough_cols,
        "doc_id",
        domain.alias("domain"),
        "lang",
        "source",
        length_with_eos.alias("n_tokens")
    )
