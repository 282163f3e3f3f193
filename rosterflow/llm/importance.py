"""Sample documents that resemble a target corpus, using importance resampling on hashed n-grams (Xie et al., 2023).

Each document's hash bucket counts are stored as bit planes, so the texts are read once for any number of targets.
Summing the planes gives the corpus distribution. Each bucket's target-to-corpus log ratio is quantized to integer
thousandths and also encoded as signed bit planes. A document's log weight is then an exact dot product computed with
a few ANDs and popcounts. Adding Gumbel noise makes top-k selection equivalent to sampling without replacement.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm import bit_slices
from rosterflow.llm.batches import map_batches, map_rows
from rosterflow.llm.documents import (
    join_documents,
    materialize_with_broadcast_hint,
    text_key,
    whole_text,
)
from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.sources.scratch import checkpoint_lookup_table, write_scratch_table

_SCALE = 1000
# Word lists use far more memory than the raw text, so long texts are split into chunks of about this many bytes.
_STRETCH_BYTES = 1 << 20
# Lowercase A-Z and replace non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def _iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    normalized = text.translate(_NORMALIZATION_TABLE)
    start = 0
    while (end := normalized.find(b" ", start + _STRETCH_BYTES)) >= 0:
        yield normalized[start:end].split()
        start = end
    yield normalized[start:].split()


def count_hashed_ngrams(
    text: bytes, buckets: int, longest: int
) -> tuple[int, np.ndarray]:
    """Return the word count and the counts of 1- to ``longest``-word n-grams, keyed by CRC-32 modulo ``buckets``."""
    n_words, counts, overlap = 0, 0, []
    for chunk in _iter_word_chunks(text):
        words = overlap + chunk
        prefixed_words = [b" " + word for word in words]
        ngram_hashes = list(map(crc32, words))
        hashes = []
        for n in range(1, longest + 1):
            hashes += ngram_hashes[max(len(overlap) - n + 1, 0) :]
            # Compute each CRC incrementally from that of the n-gram one word shorter.
            ngram_hashes = (
                list(map(crc32, prefixed_words[n:], ngram_hashes))
                if n < longest
                else []
            )
        counts += np.bincount(np.array(hashes, np.uint32) % buckets, minlength=buckets)
        n_words = n_words + len(chunk)
        overlap = words[max(len(words) - longest + 1, 0) :]
    return n_words, counts


def _encode_bit_sliced_counts(
    buckets: int, longest: int, text: bytes
) -> tuple[int, int, bytes]:
    n_words, counts = count_hashed_ngrams(text, buckets, longest)
    return n_words, int(counts.sum()), bit_slices.to_unsigned_planes(counts).tobytes()


def _decode_bit_planes(stored: bytes, buckets: int) -> np.ndarray:
    return np.frombuffer(stored, "<u8").reshape(-1, bit_slices.words_per_plane(buckets))


def _sum_bucket_counts(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        total += bit_slices.vector_sum(
            [
                _decode_bit_planes(stored, buckets)
                for stored in batch["planes"].to_pylist()
            ],
            buckets,
        )
    nonzero_buckets = np.flatnonzero(total)
    yield pa.record_batch({"bucket": nonzero_buckets, "n": total[nonzero_buckets]})


@dataclass(frozen=True)
class SlicedCorpus:
    """Materialized ``rows`` of ``doc_id``, ``text_key``, ``n_words``, ``n_features`` and bucket count ``planes``."""

    rows: DataFrame
    buckets: int
    longest: int

    @classmethod
    def of(
        cls, docs: DataFrame, buckets: int = 10_000, longest: int = 3
    ) -> "SlicedCorpus":
        """Encode ``(doc_id, text)`` rows as bit planes. Words are runs of ASCII alphanumerics and non-ASCII characters.

        Only A-Z are lowercased. The features are all space-joined n-grams of up to ``longest`` words.
        """
        keyed = docs.select(
            "doc_id",
            text_key().alias("text_key"),
            whole_text().cast("binary").alias("text"),
        )
        schema = "n_words long, n_features long, planes binary"
        encoded = map_rows(
            keyed,
            partial(_encode_bit_sliced_counts, buckets, longest),
            ["text"],
            schema,
            ["doc_id", "text_key"],
        )
        return cls(write_scratch_table(encoded, compression="zstd"), buckets, longest)

    @cached_property
    def totals(self) -> list[int]:
        """The feature count of each bucket, summed over all rows."""
        partial_sums = map_batches(
            self.rows.select("planes"),
            partial(_sum_bucket_counts, self.buckets),
            "bucket long, n long",
        )
        bucket_counts = dict(
            aggregate_by_keys(partial_sums, ["bucket"], n="sum(n)").collect()
        )
        return [bucket_counts.get(bucket, 0) for bucket in range(self.buckets)]

    def gains(self, target: DataFrame) -> np.ndarray:
        """Return each bucket's smoothed log frequency ratio of the target's ``text`` to this corpus, in thousandths."""
        texts = target.select(F.lit(0).alias("doc_id"), "text")
        target_counts = SlicedCorpus.of(texts, self.buckets, self.longest).totals
        source_counts = self.totals
        target_total, source_total = (
            float(sum(counts) + self.buckets)
            for counts in (target_counts, source_counts)
        )
        ratios = (
            (t + 1) * source_total / ((s + 1) * target_total)
            for t, s in zip(target_counts, source_counts, strict=True)
        )
        return np.array([math.floor(_SCALE * math.log(ratio)) for ratio in ratios])

    def weighted(self, log_ratios: np.ndarray) -> DataFrame:
        """Return the rows with ``planes`` replaced by ``weight``, the sum of their features' log ratios."""
        ratio_planes = bit_slices.to_signed_planes(log_ratios)
        buckets = self.buckets

        def compute_weight(stored: bytes) -> list[int]:
            return [
                bit_slices.dot_product(
                    _decode_bit_planes(stored, buckets), ratio_planes
                )
            ]

        return map_rows(
            self.rows,
            compute_weight,
            ["planes"],
            "weight long",
            self.rows.drop("planes").columns,
        )


def _gumbel_noise(seed: int) -> str:
    """Return SQL for Gumbel noise in thousandths, hashed from the seed and id so reruns and retries are repeatable."""
    uniform = f"(double(conv(left(sha2('{seed}:' || coalesce(string(doc_id), ''), 256), 8), 16, 10)) + 0.5D) / {2**32}D"
    return f"floor(-{_SCALE}D * ln(-ln({uniform})))"


def _add_sampling_rank(scored: DataFrame) -> DataFrame:
    """Add the global sampling rank, ``place``, by numbering rows per range partition and adding partition offsets."""
    order = [
        F.desc("eligible"),
        F.desc("score"),
        F.asc_nulls_last("doc_id"),
        "text_key",
    ]
    sorted_df = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = write_scratch_table(
        sorted_df.withColumns(
            {"row": F.monotonically_increasing_id(), "task": F.spark_partition_id()}
        )
    )
    partition_sizes = aggregate_by_keys(
        numbered, ["task"], size="count(*)", first="min(row)"
    )
    offsets = partition_sizes.selectExpr(
        "task", "sum(size) OVER (ORDER BY task) - size - first + 1 AS shift"
    )
    return numbered.join(checkpoint_lookup_table(offsets), "task").selectExpr(
        *scored.columns, "row + shift AS place"
    )


def draw(
    weighted: DataFrame, percent: float = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add ``score`` and ``rank`` to weighted rows, as described in :func:`rank_by_importance`."""
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw is between 0 and 100 percent")
    score = f"weight + {_gumbel_noise(seed)} AS score"
    eligible = f"n_words >= {min_words} AS eligible"
    scored = write_scratch_table(weighted.selectExpr("*", score, eligible))
    sample_size = int(percent * scored.filter("eligible").count() // 100)
    return _add_sampling_rank(scored).selectExpr(
        "* EXCEPT (eligible, place)", f"IF(place <= {sample_size}, place, NULL) AS rank"
    )


def _sample_by_importance(
    docs: DataFrame, target: DataFrame, percent: float, min_words: int, seed: int
) -> DataFrame:
    corpus = SlicedCorpus.of(docs)
    return draw(corpus.weighted(corpus.gains(target)), percent, min_words, seed)


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Weight ``(doc_id, text)`` rows by their similarity to the target's ``text``, and rank a sample of them.

    Returns per row: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (the weight plus noise) and
    ``rank``. Among rows with at least ``min_words`` words, the top ``percent`` by score, rounded down, are ranked
    from 1, with ties broken by the smaller id. All other rows have a null rank.

    A null or empty text has no features and a weight of 0, and long texts are not truncated. A null id gets the same
    noise as an empty id and sorts last in ties. Duplicate rows are all counted and get consecutive ranks. Empty input
    gives empty output, an empty target is treated as the uniform distribution, and other columns are ignored.
    """
    return _sample_by_importance(docs, target, percent, min_words, seed).drop(
        "text_key"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return the original rows sampled by :func:`rank_by_importance`, including their exact duplicates."""
    sampled = _sample_by_importance(docs, target, percent, min_words, seed).filter(
        "rank IS NOT NULL"
    )
    return join_documents(
        docs,
        materialize_with_broadcast_hint(sampled.select("doc_id", "text_key")),
        "left_semi",
    )
