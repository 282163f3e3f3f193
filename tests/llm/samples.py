"""Small synthetic test corpora, including deliberate edge cases."""

import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import sql_definitions

LONG_TEXT = "\n".join(
    f"Line {n} of a long text, with word{n % 977} and größe{n % 31}."
    for n in range(6000)
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One word"),
    (5, "A row that comes twice, id and all."),
    (5, "A row that comes twice, id and all."),
    (6, "An id with two texts."),
    (6, "The second text of that very id."),
    (None, "A row without an id."),
    (-(2**63), "Emoji 🙂, ÄÖÜ, a\xa0hard space, a NUL \0 and <|endoftext|> inside."),
    (2**63 - 1, LONG_TEXT),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """score ids kept row id key text_key digest content fingerprint tree lines queue n_rows _0 place a.b
    words k position first start length passage planes weight rank task path step shard depth""".split()

# Fragments that stress pre-tokenization: contractions, runs of each character class, and partial special tokens.
_TEXT_FRAGMENTS = [
    *"ab1é'!<|\n\t 世🙂\xa0\x1c",
    "'s",
    "'ll",
    "'re",
    "  ",
    " the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
_REPEATED_FRAGMENTS = st.builds(
    str.__mul__,
    st.sampled_from(_TEXT_FRAGMENTS),
    st.sampled_from([1] * 9 + [2, 3, 60, 400]),
)
edge_case_texts = st.lists(_REPEATED_FRAGMENTS, max_size=30).map("".join)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame, padding short rows with nulls and adding extra columns to test for name collisions."""
    schema = pa.schema(columns)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def make_benchmark_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(item_id, text)`` rows."""
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string(), doc_id=pa.int64())


def reference_split_words(text: str | None) -> list[str]:
    """Split text into runs of letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def read_column_by_key(
    corpus: str, table: str = "documents", key: str = "doc_id", value: str = "text"
) -> dict:
    """Read a Parquet table into a dict that maps the ``key`` column to the ``value`` column."""
    return {
        row[key]: row[value]
        for row in pq.read_table(f"{corpus}/{table}.parquet").to_pylist()
    }


def run_sql_definition(corpus: str, job: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB and return the result."""
    db = duckdb.connect()
    for table in ("documents", "benchmark"):
        db.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
    return db.sql(sql_definitions.build_result_query(job)).to_arrow_table()
