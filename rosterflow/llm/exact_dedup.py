"""Exact deduplication that avoids data skew when a single text makes up much of the corpus.

Duplicates are aggregated in three stages: within each task, within each salted group of a digest, and across
salts. Every stage groups by the full content, so a hash collision never merges different texts. A text with a
unique digest needs no comparison, so only its digest is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.documents import (
    join_documents,
    filter_kept_documents,
    materialize_with_broadcast_hint,
    text_key,
    whole_text,
)
from rosterflow.operators.hot_keys import skew_join_by_count
from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.sources.scratch import write_scratch_table


def _normalized_text() -> Column:
    return F.regexp_replace(whole_text(), r"[\x20\x09-\x0D]+", " ")


def _digest(column: str) -> Column:
    return F.unhex(F.sha2(column, 256))


def _add_content_digest(docs: DataFrame) -> DataFrame:
    normalized = docs.select(
        "doc_id", text_key().alias("text_key"), _normalized_text().alias("content")
    )
    return normalized.withColumn("digest", _digest("content"))


def _aggregate_duplicates(copies: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content, with its ``keep_id`` and ``group_size``.

    All rows in a partition get the same salt, so partial aggregation emits one row per partition and content.
    ``content`` is null except where it is needed to resolve a digest collision.
    """
    salted = copies.withColumn("salt", F.spark_partition_id() % salts)
    partial_groups = aggregate_by_keys(
        salted,
        ["digest", "salt", "content"],
        keep_id="min(doc_id)",
        group_size="count(*)",
    )
    groups = aggregate_by_keys(
        partial_groups.repartition("digest"),
        ["digest", "content"],
        keep_id="min(keep_id)",
        group_size="sum(group_size)",
    )
    return groups.selectExpr(
        "* EXCEPT (content)",
        "IF(count(*) OVER (PARTITION BY digest) > 1, content, NULL) content",
    )


def _label_duplicates(docs: DataFrame, salts: int) -> DataFrame:
    texts = docs.select("doc_id", "text")
    key_columns = ["doc_id", "text_key", "digest"]
    digests = write_scratch_table(
        aggregate_by_keys(_add_content_digest(texts), key_columns, n_rows="count(*)")
    )
    duplicate_digests = write_scratch_table(
        aggregate_by_keys(digests, ["digest"], n="count(*)").filter("n > 1")
    )
    candidate_keys = materialize_with_broadcast_hint(
        skew_join_by_count(digests, duplicate_digests, ["digest"], "n").select(
            "doc_id", "text_key"
        )
    )
    candidates = _add_content_digest(join_documents(texts, candidate_keys, "left_semi"))
    groups = write_scratch_table(_aggregate_duplicates(candidates, salts))

    members = skew_join_by_count(
        digests,
        groups.filter("content IS NULL").drop("content"),
        ["digest"],
        "group_size",
        "left",
    )
    if not (collisions := groups.filter("content IS NOT NULL")).isEmpty():
        content_matches = candidates.join(collisions, ["digest", "content"])
        members = members.join(
            collisions.select("digest"), "digest", "left_anti"
        ).unionByName(
            aggregate_by_keys(
                content_matches,
                [*key_columns, "keep_id", "group_size"],
                n_rows="count(*)",
            )
        )
    return members.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, n_rows) AS group_size",
        "doc_id <=> coalesce(keep_id, doc_id) AS kept",
        "lower(hex(digest)) AS text_sha256",
        "text_key",
        "n_rows",
    )


def find_exact_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; the digest
    covers the full normalized text, regardless of length. The smallest id in each group is kept, and a null id is kept
    only if there is no other. Null text is treated as an empty string. Rows with the same id and text are one document,
    although ``group_size`` counts all of them. Empty input gives empty output, and other columns are ignored.
    """
    return _label_duplicates(docs, salts).drop("text_key", "n_rows")


def drop_exact_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Return one row, with all its columns, for each document that :func:`find_exact_duplicates` keeps."""
    return filter_kept_documents(docs, _label_duplicates(docs, salts))
