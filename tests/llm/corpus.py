"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import os
from collections.abc import Iterable
from functools import cache
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from curbrate.llm.tables import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc_key group kept size copies cut point distance fingerprint component_id spans term "
    "length offset page payload digest vector bundle segment line firsts document _salt "
    "width rank score weight buckets n_words part words failed first count good tile"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two\twords",
    "ÀÉ x 😀 y\x1c z\x00",
    "\n\n",
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema or corpus table name, padding short rows with nulls."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (id, text, language, source) tuples and add conflicting columns."""
    return with_conflicting_columns(table(spark, "documents", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("in the way")))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run `query` in DuckDB against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in (*SCHEMAS, "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def generate_text(rng: Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    syllables = "ba de ki lo mu na re si tu ve wo za ché ön".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        f"{' '.join(words[i : i + 9]).capitalize()}." for i in range(0, n_words, 9)
    )


def min_component_ids(adjacency: np.ndarray, ids: list) -> list:
    """Return the minimum non-null id, if any, in each node's connected component."""
    reachable = (adjacency | np.eye(len(ids), dtype=bool)).astype(np.float32)
    for _ in range(len(ids).bit_length()):
        reachable = np.minimum(reachable @ reachable, 1)
    components = (
        [ids[i] for i in np.flatnonzero(row) if ids[i] is not None] for row in reachable
    )
    return [min(component, default=None) for component in components]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return the token ids of `text` by calling the tokenizer directly."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
