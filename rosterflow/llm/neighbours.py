"""Pair each document with its neighbour in id order, without a single-partition sort."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.documents import whole_text
from rosterflow.session import shuffle_partitions

_RANGES_PER_TASK = 16
# When computing range boundaries, each id gets one extra unit of weight per this many bytes of text.
_UNIT_BYTES = 2048


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the text of the next lower id. The lowest wraps to the highest.

    Ids are split into ranges of roughly equal byte size. The document with the highest id in each range is replicated
    to the next range, so every document's neighbour is in its own range and the texts are shuffled only once.

    A null text is treated as empty, and long texts are not truncated. Rows with a null or duplicate id each get a
    result, but their neighbour is unspecified. Empty input gives empty output, and other columns are ignored.
    """
    n_ranges = _RANGES_PER_TASK * shuffle_partitions(docs.sparkSession)
    quantiles = F.percentile_approx(
        "doc_id", [n / n_ranges for n in range(1, n_ranges)], 10 * n_ranges
    )
    weight_expr = (
        f"explode(sequence(0, coalesce(octet_length(text), 0) div {_UNIT_BYTES}))"
    )
    split_points, max_id = (
        docs.selectExpr("doc_id", weight_expr).agg(quantiles, F.max("doc_id")).first()
    )
    upper_bounds = np.unique([*(split_points or []), max_id or 0])

    @F.arrow_udf("array<long>")
    def assign_ranges(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null(0).to_numpy()
        range_ids = np.minimum(
            np.searchsorted(upper_bounds, ids), len(upper_bounds) - 1
        )
        assignments = (
            [n, (n + 1) % len(upper_bounds)] if is_boundary else [n]
            for n, is_boundary in zip(
                range_ids, upper_bounds[range_ids] == ids, strict=True
            )
        )
        return pa.array(assignments, pa.list_(pa.int64()))

    with_ranges = docs.select(
        "doc_id",
        whole_text().alias("text"),
        F.posexplode(assign_ranges("doc_id")).alias("visit", "range"),
    )
    next_text_expr = "coalesce(lead(text) OVER (PARTITION BY range ORDER BY visit, doc_id DESC), '') AS next_text"
    return (
        with_ranges.selectExpr("doc_id", "text", "visit", next_text_expr)
        .filter("visit = 0")
        .drop("visit")
    )
