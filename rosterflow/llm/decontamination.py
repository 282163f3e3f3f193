"""Find passages that documents share with a benchmark, using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides hash their word k-grams and keep the minimum of every w consecutive hashes as a fingerprint. The selection
depends on only k + w - 1 words, so two texts that share that many consecutive words are guaranteed to share a
fingerprint at the same offset within them. The two sides are joined on fingerprint. Each candidate match is extended
left and right to cover the benchmark windows around that fingerprint and then verified word for word, so hash
collisions affect only run time, not correctness.

Verification is a second equi-join, so a k-gram found in thousands of items produces a few rows per document rather
than one per item. All logic is in Spark expressions, and as long as the benchmark's measured size allows a broadcast
join, only true matches leave the scan stage.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.documents import (
    join_documents,
    materialize_with_broadcast_hint,
    text_key,
    whole_text,
)
from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.sources.scratch import checkpoint_lookup_table, write_scratch_table

# Matches a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_DOCUMENT_KEYS = ["doc_id", "text_key"]
_MATCHED_WORD_POSITIONS = """
    sort_array(array_distinct(flatten(
        transform(collect_set(struct(start, length)), hit -> sequence(hit.start, hit.start + hit.length - 1)))))"""
_MATCHED_WORD_SPANS = """
    zip_with(filter(hit_words, (word, n) -> get(hit_words, n - 1) IS DISTINCT FROM word - 1),
             filter(hit_words, (word, n) -> get(hit_words, n + 1) IS DISTINCT FROM word + 1),
             (first, last) -> named_struct('start', first, 'length', last - first + 1))"""


def _tokenize_words() -> Column:
    lowercased = F.translate(whole_text(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")


def _minimizer_extent(direction: int, comparison: str, max_extent: int) -> str:
    """Return SQL counting the consecutive hashes on one side over which the k-gram at ``position`` stays the minimum.

    The count is capped at ``width`` - 1.
    """
    when_clauses = " ".join(
        f"WHEN (get(hashes, position + {direction * (n + 1)}) {comparison} fingerprint) IS NOT TRUE THEN {n}"
        for n in range(max_extent)
    )
    return (
        f"least(CASE {when_clauses} ELSE {max_extent} END, width - 1)"
        if max_extent
        else "0"
    )


def winnow(texts: DataFrame, widths: Mapping[int, int]) -> DataFrame:
    """Select fingerprints from the ``words`` column. ``widths`` maps each k to its window size in k-grams.

    Adds ``k``, the k-gram's ``position``, its hash as ``fingerprint``, and the ``first`` and ``last`` start offsets of
    the sliding windows in which it is the minimum. Ties go to the rightmost hash.
    """

    def build_kgram_struct(k: int) -> str:
        kgram = ", ".join(
            [*(f"words[n + {offset}]" for offset in range(k - 1)), "word"]
        )
        hashes = (
            f"transform(slice(words, {k}, size(words)), (word, n) -> xxhash64({kgram}))"
        )
        return f"struct({k} AS k, {widths[k]} AS width, {hashes} AS hashes)"

    max_extent = max(widths.values()) - 1
    return (
        texts.selectExpr(
            "*", f"inline(array({', '.join(map(build_kgram_struct, widths))}))"
        )
        .selectExpr("*", "posexplode(hashes) AS (position, fingerprint)")
        .selectExpr(
            "* EXCEPT (hashes, width)",
            f"position - {_minimizer_extent(-1, '>=', max_extent)} AS first",
            f"position + {_minimizer_extent(1, '>', max_extent)} - width + 1 AS last",
        )
        .filter("first <= last")
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, k: int
) -> DataFrame:
    """Find every occurrence of a benchmark item's window in a document, with its ``start`` and ``length`` in words."""
    if not 1 <= k <= window:
        raise ValueError("A k-gram has at least one word, and no more than a window")
    items = write_scratch_table(benchmark.select("item_id", _tokenize_words())).filter(
        "size(words) > 0"
    )
    items = items.selectExpr(
        "*",
        f"least(size(words), {window}) AS length",
        f"least(size(words), {k}) AS own_k",
    )
    # The match guarantee must hold for the shortest item too, so short items narrow the windows or add a smaller k.
    widths = dict(
        sorted(
            aggregate_by_keys(
                items, ["own_k"], width="min(length) - own_k + 1"
            ).collect()
        )
    ) or {k: 1}

    windows = (
        winnow(items, widths)
        .selectExpr("*", "explode(sequence(first, last)) AS start")
        .filter("k = own_k AND start + length <= size(words)")
    )
    extents = aggregate_by_keys(
        windows,
        ["fingerprint"],
        extents="collect_set(struct(position - start AS lead, length))",
    )
    passages = windows.selectExpr(
        "array_join(slice(words, start + 1, length), ' ') AS passage", "item_id"
    ).distinct()

    # Keep only the words around each fingerprint, to limit shuffle size if the benchmark is too large to broadcast.
    fingerprints = winnow(
        docs.select("doc_id", text_key().alias("text_key"), _tokenize_words()), widths
    ).selectExpr(
        *_DOCUMENT_KEYS,
        "fingerprint",
        "position",
        "first",
        f"slice(words, first + 1, last - first + {window}) AS context",
    )
    return (
        fingerprints.join(checkpoint_lookup_table(extents), "fingerprint")
        .selectExpr("*", "inline(extents)")
        .selectExpr("*", "position - lead AS start")
        .filter("start >= first AND start + length <= first + size(context)")
        .selectExpr(
            *_DOCUMENT_KEYS,
            "start",
            "length",
            "array_join(slice(context, start - first + 1, length), ' ') passage",
        )
        .join(checkpoint_lookup_table(passages), "passage")
    )


def find_shared_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 6
) -> DataFrame:
    """Return each maximal span of matched words per document and item: ``doc_id``, ``item_id``, ``start``, ``length``.

    Tokenization, matching and edge cases follow :func:`find_contamination`, except that duplicate rows are listed once.
    """
    matched_words = aggregate_by_keys(
        _find_window_matches(docs, benchmark, window, k),
        [*_DOCUMENT_KEYS, "item_id"],
        hit_words=_MATCHED_WORD_POSITIONS,
    )
    return matched_words.selectExpr(
        "doc_id", "item_id", f"inline({_MATCHED_WORD_SPANS})"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 6
) -> DataFrame:
    """Check ``(doc_id, text)`` rows for overlap with a benchmark of ``(item_id, text)`` rows.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters; only A-Z are lowercased. A document word
    matches if it lies within an occurrence of ``window`` consecutive words of an item, or of all words of a shorter
    item. ``k`` trades off the number of fingerprints against false-positive candidates and does not affect the result.

    Returns per row: ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` of matched words as 0-based (start, length)
    pairs, and the sorted ``item_ids`` that matched.

    Null or empty text has no words, on either side. Long texts are processed in full, in linear time. Document rows
    with null ids and duplicate rows each get a result. Item ids are deduplicated, and an item with a null id still
    matches words but is not listed. Empty input gives empty output, an empty benchmark matches nothing, and other
    columns are ignored.
    """
    matches = _find_window_matches(docs, benchmark, window, k)
    doc_matches = aggregate_by_keys(
        matches,
        _DOCUMENT_KEYS,
        hit_words=_MATCHED_WORD_POSITIONS,
        item_ids="sort_array(collect_set(item_id))",
    ).selectExpr(
        "doc_id AS id",
        "text_key AS key",
        "size(hit_words) AS n_hit",
        f"{_MATCHED_WORD_SPANS} AS spans",
        "item_ids",
    )
    word_counts = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        F.regexp_count(whole_text(), F.lit(_WORD)).alias("n"),
    )
    return word_counts.join(
        doc_matches, F.expr("doc_id <=> id AND text_key = key"), "left"
    ).selectExpr(
        "doc_id",
        "bigint(n) AS n_words",
        "bigint(coalesce(n_hit, 0)) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 6
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, unchanged."""
    contaminated = (
        _find_window_matches(docs, benchmark, window, k)
        .select(_DOCUMENT_KEYS)
        .distinct()
    )
    return join_documents(
        docs, materialize_with_broadcast_hint(contaminated), "left_anti"
    )
