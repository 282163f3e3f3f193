"""Deduplicate lines across documents, using an index that supports incremental inserts and deletes.

Exact tables record which documents contain each line and how many there are. Sharded cuckoo filters hold the
currently repeated lines, so the scan only checks their few hits against the exact counts. A line is added to its
filter when its count reaches the threshold, and removed when deletes take it below. The index never modifies texts,
so deleting documents restores exactly the lines that they caused to be dropped from other documents.

All tables are partitioned by line hash, and an update rewrites only the affected partitions. If the exact entries
for the repeated lines fit within the broadcast limit, no text is shuffled; otherwise only texts with a filter hit
are. The most frequent lines are still broadcast in that case, so a hot key never skews a single task.
"""

import json
import struct
from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.batches import filter_rows, map_rows
from rosterflow.llm.cuckoo import CuckooFilter
from rosterflow.llm.documents import text_key, whole_text
from rosterflow.llm.sharded import ShardedTable
from rosterflow.operators.hot_keys import skew_join_by_count
from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.session import shuffle_partitions
from rosterflow.sources.folders import Folder
from rosterflow.sources.scratch import write_scratch_table

# A key is identified by 128 bits of its SHA-256. The high half selects the shard; the low half goes into the filter.
_KEY_COLUMNS = ["high", "low"]
_KEY_STRUCT = struct.Struct("<qq")
_TABLE_SPECS = {
    "reference_table": ("high long, low long, doc_id long", "high"),
    "count_table": ("high long, low long, n_docs long, keeper long", "high"),
    "filter_table": ("shard long, slots binary", "shard"),
}
_HITS_SCHEMA = "hits array<struct<high: long, low: long, lines: array<int>>>"
_DOC_KEY_COLUMNS = ["doc_id", "text_key"]
_SETTINGS_FILE = "settings.json"
# Broadcast size per repeated key: both hash halves, the canonical document id and an allowance for the filter.
_ENTRY_BYTES = 32


def _line_keys(text: str, min_chars: int) -> Iterator[tuple[int, int, int]]:
    """Yield the line number and key of each long enough line. Using bytes limits stripping and lowercasing to ASCII."""
    for line_number, line in enumerate(text.encode().lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
            yield line_number, *_KEY_STRUCT.unpack_from(sha256(key).digest())


def _update_shard_filter(
    slots: bytes, entering: list[int] | None, leaving: list[int] | None
) -> list[bytes | None]:
    """Apply removals and additions to a shard's filter and return it, or null if it overflowed."""
    shard_filter = CuckooFilter(slots)
    succeeded = all(map(shard_filter.remove, leaving or [])) and all(
        map(shard_filter.add, sorted(entering or []))
    )
    return [bytes(shard_filter) if succeeded else None]


def _pack_entries(entries: list[dict]) -> list[bytes]:
    return [
        array(
            "q",
            [entry[name] for name in ("low", "high", "keeper") for entry in entries],
        ).tobytes()
    ]


def _find_canonical_doc_id(packed: bytes, high: int, low: int) -> int | None:
    """Look up a key's canonical document id in its shard's packed entries. Return None if the key is not repeated."""
    values = memoryview(packed).cast("q")
    size = len(values) // 3
    candidates = range(
        bisect_left(values, low, 0, size), bisect_right(values, low, 0, size)
    )
    return next(
        (values[2 * size + n] for n in candidates if values[size + n] == high), None
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        whole_text().alias("text"),
        text_key().alias("text_key"),
    )


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a corpus. Each update returns a new index and leaves the old one valid.

    A line's key is the line stripped of surrounding ASCII whitespace, with A-Z lowercased. A key is repeated if it
    has at least ``min_chars`` code points and occurs in at least ``min_docs`` documents. Of those, the one with the
    largest id is the canonical document (``keeper``) and retains the line.
    """

    reference_table: ShardedTable
    count_table: ShardedTable
    filter_table: ShardedTable
    min_chars: int
    min_docs: int
    keys_per_shard: int
    shards: int = 1
    n_repeated: int = 0

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_chars: int = 20,
        min_docs: int = 3,
        keys_per_shard: int = 4096,
        parts: int | None = None,
    ) -> "LineIndex":
        """Create an empty index. The shard count doubles to keep the average within ``keys_per_shard`` repeated keys.

        Tables have ``parts`` partitions (by default the shuffle partition count), rounded down to a power of two.
        """
        parts = 1 << (parts or shuffle_partitions(spark)).bit_length() - 1
        tables = (ShardedTable(spark, *spec, parts) for spec in _TABLE_SPECS.values())
        return cls(*tables, min_chars, min_docs, keys_per_shard)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LineIndex":
        """Load an index written by :meth:`save`."""
        settings = json.loads(Folder(spark, location).read_text(_SETTINGS_FILE))
        parts = settings.pop("parts")
        tables = (
            ShardedTable(spark, *spec, parts).at(f"{location}/{name}")
            for name, spec in _TABLE_SPECS.items()
        )
        return cls(*tables, **settings)

    def save(self, location: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial write cannot be loaded."""
        for name in _TABLE_SPECS:
            table = getattr(self, name)
            table.of(table.read(), f"{location}/{name}")
        settings = {
            name: value
            for name, value in vars(self).items()
            if name not in _TABLE_SPECS
        }
        settings["parts"] = self.count_table.parts
        Folder(self.count_table.spark, location).add_text(
            _SETTINGS_FILE, json.dumps(settings)
        )

    @property
    def counts(self) -> DataFrame:
        """The document count (``n_docs``) and canonical document id (``keeper``) of each key."""
        return self.count_table.read()

    @property
    def filters(self) -> DataFrame:
        """The serialized cuckoo filter (``slots``) of each ``shard``."""
        return self.filter_table.read()

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents by ``doc_id``. Rows sharing an id count as one document, and null ids are skipped."""
        index = self.delete(docs)
        min_chars = self.min_chars

        def extract_keys(text: str) -> list[list[tuple[int, int]]]:
            return [list({(high, low) for _, high, low in _line_keys(text, min_chars)})]

        valid_docs = _select_keyed_texts(docs).filter("doc_id IS NOT NULL")
        doc_keys = map_rows(
            valid_docs,
            extract_keys,
            ["text"],
            "keys array<struct<high: long, low: long>>",
            ["doc_id"],
        )
        added_refs = index.reference_table.of(
            doc_keys.selectExpr("inline(keys)", "doc_id").distinct()
        )
        partial_counts = added_refs.read().selectExpr(
            *_KEY_COLUMNS, "1L AS n_docs", "doc_id AS keeper"
        )
        partial_counts = partial_counts.unionByName(
            index.count_table.read(added_refs.filled)
        )
        counts = aggregate_by_keys(
            partial_counts, _KEY_COLUMNS, n_docs="sum(n_docs)", keeper="max(keeper)"
        )
        return index._with_counts(
            index.reference_table | added_refs, counts, added_refs.filled
        )

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Delete documents, matching on ``doc_id`` only. Ids that are not in the index are ignored."""
        table = self.reference_table
        ids = docs.select(F.col("doc_id").cast("long"))
        deleted_refs = (
            table.of(table.read().join(ids, "doc_id", "left_semi"))
            if table.filled
            else table
        )
        if not (parts := deleted_refs.filled):
            return self
        counts = self.count_table.read(parts)
        affected_keys = write_scratch_table(
            counts.join(
                deleted_refs.read().select(*_KEY_COLUMNS).distinct(),
                _KEY_COLUMNS,
                "left_semi",
            )
        )
        retained_refs = table.of(table.read(parts).join(ids, "doc_id", "left_anti"))
        affected_refs = skew_join_by_count(
            retained_refs.read(), affected_keys, _KEY_COLUMNS, "n_docs"
        )
        updated_counts = aggregate_by_keys(
            affected_refs, _KEY_COLUMNS, n_docs="count(*)", keeper="max(doc_id)"
        )
        counts = counts.join(affected_keys, _KEY_COLUMNS, "left_anti").unionByName(
            updated_counts
        )
        return self._with_counts(table.without(parts) | retained_refs, counts, parts)

    def losses(self, docs: DataFrame, broadcast_bytes: int = 128 << 20) -> DataFrame:
        """Report dropped lines per row and key: ``doc_id``, ``text_key``, ``lines``, ``n_docs`` and ``keeper``.

        Line numbers are zero-based. Filters are broadcast up to ``broadcast_bytes``; lines in the remaining shards
        skip the prefilter. The exact counts decide in either case. Edge cases are handled as in :meth:`dedup`.
        """
        return self._losses(_select_keyed_texts(docs), self._screen(broadcast_bytes))

    def dedup(self, docs: DataFrame, broadcast_bytes: int = 128 << 20) -> DataFrame:
        """Drop repeated lines, returning ``doc_id``, the cleaned ``text``, ``n_lines`` and ``n_dropped`` per row.

        Full texts are split on line feeds, and a null or empty text is one empty line. The canonical document keeps
        all its copies of a line. A row that was not inserted, such as one with a null id, loses every repeated line.
        Duplicate rows each get a result, empty input gives empty output, and other columns are ignored.
        ``broadcast_bytes`` selects how filter hits are verified, and does not affect the result.
        """
        strategy = (
            self._in_the_scan
            if self.n_repeated * _ENTRY_BYTES <= broadcast_bytes
            else self._by_joins
        )
        return strategy(_select_keyed_texts(docs), self._screen(broadcast_bytes))

    def _screen(
        self, broadcast_bytes: int
    ) -> Callable[[str], list[tuple[int, int, list[int]]]]:
        """Build a prefilter that returns a text's candidate repeated keys, each with its line numbers."""
        broadcast_filters = self.filter_table.spark.sparkContext.broadcast(
            self._filters_within(broadcast_bytes)
        )
        min_chars, shards = self.min_chars, self.shards

        def find_candidates(text: str) -> list[tuple[int, int, list[int]]]:
            lines_by_key = defaultdict(list)
            for line_number, high, low in _line_keys(text, min_chars):
                shard_filter = broadcast_filters.value.get(high % shards)
                if shard_filter is None or low in shard_filter:
                    lines_by_key[high, low].append(line_number)
            return [(*key, line_numbers) for key, line_numbers in lines_by_key.items()]

        return find_candidates

    def _losses(self, texts: DataFrame, find_candidates: Callable) -> DataFrame:
        candidates = map_rows(
            texts,
            lambda text: [find_candidates(text)],
            ["text"],
            _HITS_SCHEMA,
            _DOC_KEY_COLUMNS,
        )
        hits = write_scratch_table(
            candidates.selectExpr(*_DOC_KEY_COLUMNS, "inline(hits)")
        )
        confirmed = skew_join_by_count(hits, self._repeated(), _KEY_COLUMNS, "n_docs")
        return confirmed.filter("NOT doc_id <=> keeper").select(
            *_DOC_KEY_COLUMNS, "lines", "n_docs", "keeper"
        )

    def _in_the_scan(self, texts: DataFrame, find_candidates: Callable) -> DataFrame:
        shard_entries = aggregate_by_keys(
            self._repeated(),
            ["shard"],
            entries="sort_array(collect_list(struct(low, high, keeper)))",
        )
        packed = dict(
            map_rows(
                shard_entries, _pack_entries, ["entries"], "packed binary", ["shard"]
            ).collect()
        )
        broadcast_entries = texts.sparkSession.sparkContext.broadcast(packed)
        shards = self.shards

        def drop_repeated_lines(doc_id: int | None, text: str) -> tuple[str, int, int]:
            dropped, lines = set(), text.split("\n")
            for high, low, line_numbers in find_candidates(text):
                if _find_canonical_doc_id(
                    broadcast_entries.value.get(high % shards, b""), high, low
                ) not in (None, doc_id):
                    dropped.update(line_numbers)
            return (
                "\n".join(line for n, line in enumerate(lines) if n not in dropped),
                len(lines),
                len(dropped),
            )

        return map_rows(
            texts,
            drop_repeated_lines,
            ["doc_id", "text"],
            "text string, n_lines long, n_dropped long",
            ["doc_id"],
        )

    def _by_joins(self, texts: DataFrame, find_candidates: Callable) -> DataFrame:
        dropped_lines = self._losses(texts, find_candidates)
        drops_by_doc = aggregate_by_keys(
            dropped_lines, _DOC_KEY_COLUMNS, dropped="flatten(collect_set(lines))"
        ).toDF("id", "key", "dropped")
        clean_docs = filter_rows(
            texts, lambda text: not find_candidates(text), F.col("text")
        )
        candidate_docs = filter_rows(
            texts, lambda text: bool(find_candidates(text)), F.col("text")
        )
        joined = candidate_docs.join(
            drops_by_doc, F.expr("doc_id <=> id AND text_key = key"), "left"
        )
        with_lines = joined.unionByName(
            clean_docs, allowMissingColumns=True
        ).withColumn("lines", F.split("text", "\n"))
        deduped_text_expr = r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n]), '\n')"
        return with_lines.selectExpr(
            "doc_id",
            f"IF(dropped IS NULL, text, {deduped_text_expr}) AS text",
            "bigint(size(lines)) AS n_lines",
            "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
        )

    def _repeated(self, parts: frozenset[int] | None = None) -> DataFrame:
        repeated = self.count_table.read(parts).filter(f"n_docs >= {self.min_docs}")
        return repeated.selectExpr("*", f"pmod(high, {self.shards}) AS shard")

    def _filters_within(self, max_bytes: int) -> dict[int, CuckooFilter]:
        filters = self.filters
        shards = min(
            self.shards,
            max_bytes
            // filters.selectExpr("coalesce(max(length(slots)), 1)").first()[0],
        )
        stored_filters = {
            shard: CuckooFilter(slots)
            for shard, slots in filters.filter(f"shard < {shards}").collect()
        }
        return dict.fromkeys(range(shards), CuckooFilter.of([])) | stored_filters

    def _with_counts(
        self, references: ShardedTable, counts: DataFrame, parts: frozenset[int]
    ) -> "LineIndex":
        """Replace the counts in ``parts``. Update filters incrementally, rebuilding new, split or overflowed ones."""
        if not parts:
            return self
        count_table = self.count_table.without(parts) | self.count_table.of(counts)
        index = replace(self, reference_table=references, count_table=count_table)
        before = self._repeated(parts)
        after = index._repeated(parts)
        n_repeated = self.n_repeated - before.count() + after.count()
        required_shards = 1 << (n_repeated // self.keys_per_shard).bit_length()
        index = replace(
            index, shards=max(self.shards, required_shards), n_repeated=n_repeated
        )

        # Shard and partition counts are powers of two, so a shard lies within one partition or vice versa.
        all_parts = frozenset(range(count_table.parts))
        stale_parts = (
            frozenset(part % self.shards for part in parts)
            if index.shards == self.shards
            else all_parts
        )
        filters = self.filter_table.read(())
        if index.shards == self.shards and stale_parts & self.filter_table.filled:
            added_keys = aggregate_by_keys(
                after.join(before, _KEY_COLUMNS, "left_anti"),
                ["shard"],
                entering="collect_list(low)",
            )
            removed_keys = aggregate_by_keys(
                before.join(after, _KEY_COLUMNS, "left_anti"),
                ["shard"],
                leaving="collect_list(low)",
            )
            changes = (
                self.filter_table.read(stale_parts)
                .join(added_keys, "shard", "left")
                .join(removed_keys, "shard", "left")
            )
            updated = map_rows(
                changes,
                _update_shard_filter,
                ["slots", "entering", "leaving"],
                "slots binary",
                ["shard"],
            )
            filters = write_scratch_table(updated.filter("slots IS NOT NULL"))

        affected_keys = index._repeated(
            frozenset(part for part in all_parts if part % index.shards in stale_parts)
        )
        shards_to_rebuild = aggregate_by_keys(
            affected_keys.join(filters, "shard", "left_anti"),
            ["shard"],
            lows="sort_array(collect_list(low))",
        )
        rebuilt = map_rows(
            shards_to_rebuild,
            lambda lows: [bytes(CuckooFilter.of(lows))],
            ["lows"],
            "slots binary",
            ["shard"],
        )
        refreshed_filters = self.filter_table.of(filters.unionByName(rebuilt))
        return replace(
            index,
            filter_table=self.filter_table.without(stale_parts) | refreshed_filters,
        )
