"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ra tu sen vo pa".split(),
    "bb": "sch ür ein zw eck ung ach öf".split(),
    "cc": "жа ро ви на ско ли ту ще".split(),
}
# Nonsense words used as placeholders for toxic terms.
TOXIC_WORDS = ["grobnik", "zazzfug", "blurgle"]


def prose(seed: int, words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    syllable_counts = (rng.randint(1, 4) for _ in range(words))
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


def insulting(seed: int, words: int, lang: str = "aa") -> str:
    tokens = prose(seed, words, lang).split()
    tokens.insert(seed % words, TOXIC_WORDS[seed % len(TOXIC_WORDS)])
    return " ".join(tokens)


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, padding short rows with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)
