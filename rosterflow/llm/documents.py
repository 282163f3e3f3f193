"""Shared helpers for document tables. All operators expect nullable ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rosterflow.sources.scratch import write_scratch_table

# About 100 MB as a hash table, assuming each row holds a few numbers or one digest.
BROADCAST_ROWS = 1_000_000


def whole_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_key() -> Column:
    """Return a hash of the text, used to distinguish different texts with the same ``doc_id``."""
    return F.xxhash64(whole_text())


def materialize_with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Materialize narrow, fixed-width rows and add a broadcast hint if there are at most ``BROADCAST_ROWS``."""
    materialized = write_scratch_table(df)
    return (
        F.broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def join_documents(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents to ``doc_keys`` on ``doc_id`` (null-safe) and ``text_key``."""
    keyed = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key().alias("key")
    )
    return keyed.join(doc_keys, F.expr("id <=> doc_id AND key = text_key"), how).select(
        "row.*"
    )


def filter_kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each document labeled ``kept``.

    ``labels`` has ``doc_id``, ``text_key``, ``kept`` and ``n_rows``, the document's row count. Only the keys of dropped
    or duplicated documents are joined, so the corpus is not shuffled as long as those are few enough to broadcast.
    """
    dropped_or_duplicated = materialize_with_broadcast_hint(
        labels.filter("NOT kept OR n_rows > 1").select("doc_id", "text_key", "kept")
    )
    unique_docs = join_documents(docs, dropped_or_duplicated, "left_anti")
    duplicate_keys = dropped_or_duplicated.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", text_key()).orderBy(F.to_json(F.struct("*")))
    )
    ranked = join_documents(docs, duplicate_keys, "left_semi").select(
        F.struct("*").alias("row"), row_number.alias("place")
    )
    return unique_docs.union(ranked.filter("place = 1").select("row.*"))
