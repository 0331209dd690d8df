"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelwatch.llm.linking import BlockingConfig

# Limits low enough that a few dozen documents trigger hot-key handling and group splitting.
TINY_BLOCKS = BlockingConfig(block_members=6, hot_holders=12)

PYTHON_NODE_PATTERN = "Python|Pandas|Arrow"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "id",
    "root",
    "fact",
    "fact_key",
    "part",
    "length",
    "findings",
    "blocks",
    "a.b",
)


def table(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so scanning it needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create documents from (doc_id, text[, source]) tuples and add the conflicting columns."""
    return with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect the rows and assert that the conflicting columns passed through unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def random_text(seed: int, n_words: int) -> str:
    """Generate random words that are unlikely to overlap with those of other seeds."""
    rng = Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for i, word in zip(
        Random(seed).sample(range(len(words)), n_edits),
        random_text(-seed, n_edits).split(),
    ):
        words[i] = word + "x"
    return " ".join(words)


def read_column_by_id(
    data_dir: str, table_name: str, id_col: str, value_col: str
) -> dict:
    """Read one column of a sample table into a dict keyed by `id_col`."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(arrow_table[id_col].to_pylist(), arrow_table[value_col].to_pylist())
    )
