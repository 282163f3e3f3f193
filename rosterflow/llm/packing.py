"""Pack documents into training sequences that each follow the target source mixture.

Each source is a token queue scheduled by deficit round-robin: in every round a queue is credited with its
share of one window, emits as many whole grains (blocks of ``grain`` tokens) as its credit covers, and carries
the remainder over. The emitted tokens form one stream that is split into windows, so only the last is short.

A queue's deficit after any number of rounds can be computed directly from its quantum. Each task therefore
starts from exactly the deficits left by all earlier rounds, and the result matches a single sequential
scheduler regardless of how the data is partitioned.

Large numbers of sources are scheduled hierarchically: the same algorithm runs across groups of queues and then
within each group. A document therefore only needs metadata for its few sibling queues at each level.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.batch_encoding import BatchEncoder
from rosterflow.llm.batches import map_batches
from rosterflow.llm.bpe import encode_text
from rosterflow.llm.documents import materialize_with_broadcast_hint, whole_text
from rosterflow.llm.vocabulary import ID_BYTES, Vocabulary
from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.session import shuffle_partitions
from rosterflow.sources.scratch import checkpoint_lookup_table, write_scratch_table

# Deficits use fixed-point arithmetic at this scale so that rounding is identical across tasks.
CREDITS_PER_TOKEN = 1 << 16
# Longer texts use the streaming encoder, which produces the same ids and only needs memory for its output.
_STREAMING_THRESHOLD_CHARS = 1 << 22

_PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class RoundRobin:
    """Deficit round-robin schedule over queues of known sizes. Rounds are 1-based and serve the queues in order.

    Each queue's scheduling group consists of ``rivals`` consecutive queues from ``first_rival``, including itself.
    """

    sizes: np.ndarray
    quanta: np.ndarray
    opening_deficits: np.ndarray
    first_rival: np.ndarray
    rivals: np.ndarray
    grain: int

    @classmethod
    def plan(
        cls, sizes: list[int], shares: list[float], window: float, grain: int
    ) -> "RoundRobin":
        """Schedule one window per round. Initial deficits are staggered so small queues do not all emit at once."""
        quanta = np.rint(
            np.array(shares) / (sum(shares) or 1) * window * CREDITS_PER_TOKEN
        ).astype(np.int64)
        deficits = np.arange(len(sizes)) * grain * CREDITS_PER_TOKEN // len(sizes)
        group_sizes = np.full(len(sizes), len(sizes))
        return cls(
            np.array(sizes, np.int64),
            np.maximum(quanta, 1),
            deficits,
            np.zeros_like(group_sizes),
            group_sizes,
            grain,
        )

    @classmethod
    def side_by_side(cls, schedules: Sequence["RoundRobin"]) -> "RoundRobin":
        """Concatenate independent schedules into one, numbering their queues consecutively."""
        field_names = ("sizes", "quanta", "opening_deficits")
        counts = np.array([len(schedule.sizes) for schedule in schedules])
        concatenated = (
            np.concatenate([getattr(schedule, name) for schedule in schedules])
            for name in field_names
        )
        return cls(
            *concatenated,
            (counts.cumsum() - counts).repeat(counts),
            counts.repeat(counts),
            schedules[0].grain,
        )

    def round_of(self, queue: np.ndarray, grain: np.ndarray) -> np.ndarray:
        """Return the first round in which a queue has enough credit to emit the grain at the given 0-based index."""
        required_credits = (
            grain + 1
        ) * self.grain * CREDITS_PER_TOKEN - self.opening_deficits[queue]
        return -(-required_credits // self.quanta[queue])

    @cached_property
    def _last_rounds(self) -> np.ndarray:
        return self.round_of(np.arange(len(self.sizes)), self.sizes // self.grain)

    def served(self, queue: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after the given rounds: total credit minus its deficit."""
        total_credits = (
            self.opening_deficits[queue]
            + np.minimum(rounds, self._last_rounds[queue]) * self.quanta[queue]
        )
        return np.minimum(
            total_credits // (self.grain * CREDITS_PER_TOKEN) * self.grain,
            self.sizes[queue],
        )

    def served_by_others(
        self, queue: np.ndarray, round_number: np.ndarray
    ) -> np.ndarray:
        """Return the number of tokens emitted by sibling queues before a queue's turn in the given round."""
        group_start = self.first_rival[queue]
        group_size = self.rivals[queue]
        total = np.zeros_like(round_number)
        for i in range(group_size.max(initial=0)):
            sibling = np.where(i < group_size, group_start + i, queue)
            total += self.served(sibling, round_number - (sibling > queue)) * (
                sibling != queue
            )
        return total


def _expand_ranges(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive ranges, returning every value and the index of the range it belongs to."""
    counts = last - first + 1
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_idx)) + (first - np.cumsum(counts) + counts)[range_idx],
        range_idx,
    )


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from its previous value."""
    return np.flatnonzero(
        np.r_[True, np.any([column[1:] != column[:-1] for column in columns], axis=0)]
    )


def _build_schedule(
    level: pa.StructArray, window: int, grain: int
) -> tuple[RoundRobin, np.ndarray]:
    """Return a batch's combined schedule for one hierarchy level, and each document's queue index in it."""
    _, first_rows, group_idx = np.unique(
        level.field("group").to_numpy(), return_index=True, return_inverse=True
    )
    groups = level.take(first_rows).to_pylist()
    group_schedules = [
        RoundRobin.plan(
            group["sizes"],
            group["shares"],
            max(window * sum(group["shares"]), 1),
            grain,
        )
        for group in groups
    ]
    schedule = RoundRobin.side_by_side(group_schedules)
    return (
        schedule,
        np.unique(schedule.first_rival)[group_idx] + level.field("place").to_numpy(),
    )


def _split_at_turns(
    schedule: RoundRobin, queue: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split queue spans at turn boundaries, returning each run's span index, stream offset and length."""
    grain_idx, span_idx = _expand_ranges(
        starts // schedule.grain, (starts + lengths - 1) // schedule.grain
    )
    round_number = schedule.round_of(queue[span_idx], grain_idx)
    turn_starts = _find_run_starts(span_idx, round_number)
    shift = schedule.served_by_others(
        queue[span_idx[turn_starts]], round_number[turn_starts]
    )

    # Merge consecutive turns into one contiguous run when no other queue was served between them.
    run_starts = _find_run_starts(span_idx[turn_starts], shift)
    grain_idx = grain_idx[turn_starts[run_starts]]
    span_idx = span_idx[turn_starts[run_starts]]
    shift = shift[run_starts]
    begin = np.maximum(grain_idx * schedule.grain, starts[span_idx])
    end = np.where(
        np.r_[span_idx[1:] == span_idx[:-1], False],
        np.roll(begin, -1),
        (starts + lengths)[span_idx],
    )
    return span_idx, begin + shift, end - begin


def _split_into_pieces(
    batch: pa.RecordBatch, window: int, grain: int, stored_as: str
) -> pa.RecordBatch:
    """Split documents at the turn boundaries of every level and at window boundaries."""
    begin = batch["first"].to_numpy()
    doc_tokens = batch["doc_tokens"].to_numpy()
    doc_idx, size = np.arange(len(begin)), doc_tokens
    for level in batch["levels"].flatten():
        schedule, queue = _build_schedule(level, window, grain)
        run_idx, begin, size = _split_at_turns(schedule, queue[doc_idx], begin, size)
        doc_idx = doc_idx[run_idx]

    sequence_id, run_idx = _expand_ranges(begin // window, (begin + size - 1) // window)
    position = np.maximum(begin[run_idx], sequence_id * window)
    length = np.minimum((begin + size)[run_idx], (sequence_id + 1) * window) - position
    start = (
        length.cumsum() - length - (doc_tokens.cumsum() - doc_tokens)[doc_idx[run_idx]]
    )

    # The pieces cover the batch's ids contiguously and in order, so they can share one buffer with new offsets.
    tokens = np.frombuffer(b"".join(batch["ids"].to_pylist()), stored_as).astype("<u4")
    offsets = (np.r_[0, np.cumsum(length)] * ID_BYTES).astype(np.int32)
    ids = pa.Array.from_buffers(
        pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)]
    )
    piece_columns = {
        "start": start,
        "length": length,
        "sequence_id": sequence_id,
        "offset": position % window,
        "ids": ids,
    }
    return pa.record_batch(
        {
            name: batch[name].take(doc_idx[run_idx])
            for name in ("doc_id", "source", "doc_tokens")
        }
        | piece_columns
    )


def _tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, stored_as: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, token ``ids`` terminated by ``end_id``, and token count."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        BatchEncoder(vocabulary)
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        if len(texts) == 1 and len(texts[0]) > _STREAMING_THRESHOLD_CHARS:
            ids = np.frombuffer(
                encode_text(broadcast_encoder.value.vocabulary, texts[0]), "<u4"
            )
            offsets = np.array([0, len(ids)])
        else:
            ids, first_pre_token, _, first_id = broadcast_encoder.value.encode(texts)
            offsets = first_id[first_pre_token]
        terminated_ids = np.insert(ids.astype(stored_as), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        buffers = [
            None,
            pa.py_buffer((offsets * terminated_ids.itemsize).astype(np.int32)),
            pa.py_buffer(terminated_ids),
        ]
        token_columns = {
            "ids": pa.Array.from_buffers(pa.binary(), len(texts), buffers),
            "doc_tokens": np.diff(offsets),
        }
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "source": batch["source"]} | token_columns
        )

    typed_docs = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), whole_text()
    )
    schema = "doc_id long, source string, ids binary, doc_tokens long"
    return map_batches(
        typed_docs.toDF("doc_id", "source", "text"), partial(map, encode_batch), schema
    )


def _build_source_queues(tokens: DataFrame, mixture: Mapping[str, float]) -> DataFrame:
    """Return each source's ``queue`` id, its ``size`` in tokens, and its ``share`` of a window."""
    target_shares = tokens.sparkSession.createDataFrame(
        pa.table(
            {
                "source": pa.array(mixture, pa.string()),
                "target": pa.array(mixture.values(), pa.float64()),
            }
        )
    )
    sizes = write_scratch_table(
        aggregate_by_keys(tokens, ["source", "queue"], size="sum(doc_tokens)").join(
            target_shares, "source", "left"
        )
    )
    total_exprs = (
        "coalesce(sum(size) FILTER (WHERE target IS NULL), 0)",
        "sort_array(collect_list(target))",
    )
    unlisted_tokens, targets = sizes.selectExpr(*total_exprs).first()
    remaining_share = max(1 - sum(mixture.values()), 0) if unlisted_tokens else 0
    share = F.coalesce(
        "target", F.col("size") * (remaining_share / max(unlisted_tokens, 1))
    ) / (sum(targets) + remaining_share or 1)
    return sizes.select("queue", "size", share.alias("share"))


def _build_queue_hierarchy(queues: DataFrame, fan_out: int) -> DataFrame:
    """Return each queue's ``levels``, bottom up: its group, its index there, and the members' sizes and shares."""
    num_queues, depth = queues.count(), 1
    while fan_out**depth < num_queues:
        depth += 1
    nodes = queues.withColumnRenamed("queue", "node")
    paths = queues.selectExpr("queue", "queue AS node")
    for level in reversed(range(depth)):
        grouped_nodes = nodes.selectExpr("*", f"pmod(node, {fan_out**level}) AS group")
        member_lists = aggregate_by_keys(
            grouped_nodes,
            ["group"],
            members="sort_array(collect_list(struct(node, size, share)))",
        )
        groups = member_lists.selectExpr(
            "group",
            "members.node AS nodes",
            "members.size AS sizes",
            "members.share AS shares",
        )
        memberships = groups.selectExpr("*", "posexplode(nodes) AS (place, node)")
        level_expr = f"struct(group, place, sizes, shares) AS level_{level}"
        paths = paths.join(memberships, "node").selectExpr(
            *paths.drop("node").columns, level_expr, "group AS node"
        )
        sum_exprs = (
            "aggregate(sizes, 0L, (a, b) -> a + b) AS size",
            "aggregate(shares, 0D, (a, b) -> a + b) AS share",
        )
        nodes = groups.selectExpr("group AS node", *sum_exprs)
    return checkpoint_lookup_table(
        paths.select(
            "queue", F.struct(paths.drop("queue", "node").columns).alias("levels")
        )
    )


def _add_queue_offsets(tokens: DataFrame) -> DataFrame:
    """Add ``first``, the number of tokens that precede each document in its queue.

    Documents are ordered by hash. The leading hash bits split each queue into buckets that are summed
    independently, so a large source is distributed across all tasks.
    """
    bucket_bits = (4 * shuffle_partitions(tokens.sparkSession)).bit_length()
    bucketed = tokens.selectExpr(
        "*", f"shiftright(draw, {64 - bucket_bits}) AS stretch"
    )
    bucket_offsets = aggregate_by_keys(
        bucketed, ["queue", "stretch"], size="sum(doc_tokens)"
    ).selectExpr(
        "queue",
        "stretch",
        "sum(size) OVER (PARTITION BY queue ORDER BY stretch) - size AS ahead",
    )
    running_total = "sum(doc_tokens) OVER (PARTITION BY queue, stretch ORDER BY draw, doc_id ROWS UNBOUNDED PRECEDING)"
    with_offsets = bucketed.join(
        materialize_with_broadcast_hint(bucket_offsets), ["queue", "stretch"]
    )
    return with_offsets.selectExpr(
        "* EXCEPT (stretch, draw, ahead)",
        f"ahead + {running_total} - doc_tokens AS first",
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 1024,
    mixture: Mapping[str, float] | None = None,
    end_id: int = 0,
    grain: int = 8,
    fan_out: int = 32,
) -> DataFrame:
    """Tokenize ``(doc_id, text, source)`` rows, append ``end_id`` to each, and split them into sequence pieces.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, its ``start`` in the document, ``length``,
    ``sequence_id``, its ``offset`` in the sequence, and its ``ids`` as little-endian unsigned 32-bit integers.

    ``mixture`` maps sources to their target share of each window. Unlisted sources split the remainder in
    proportion to their size, so by default each window matches the corpus distribution. Every token is packed
    exactly once: when a queue is exhausted, its share is redistributed proportionally among the others. Each turn
    emits a multiple of ``grain`` tokens; a larger grain gives longer pieces, but the proportions then hold across
    several windows rather than within each. Every source, including null, has its own queue, and queues are
    scheduled in groups of about ``fan_out``.

    A null or empty text produces only ``end_id``, and a long text spans multiple sequences. Null ids pass through,
    duplicate rows are each packed, empty input produces no pieces, and other columns are ignored.
    """
    mixture = dict(mixture or {})
    if (
        min(window, grain) < 1
        or any(share <= 0 for share in mixture.values())
        or sum(mixture.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "The window, the grain and the shares must be positive, and the shares at most 1 in all"
        )
    if fan_out < 2:
        raise ValueError("A group has room for at least two queues")
    stored_as = "<u2" if max(end_id, *vocabulary.token_bytes) < 1 << 16 else "<u4"
    encoded = _tokenize_documents(docs, vocabulary, end_id, stored_as)
    hash_exprs = "xxhash64(source) AS queue", "xxhash64(doc_id, source, ids) AS draw"
    tokens = write_scratch_table(
        encoded.selectExpr("*", *hash_exprs), compression="zstd"
    )
    with_levels = _add_queue_offsets(tokens).join(
        _build_queue_hierarchy(_build_source_queues(tokens, mixture), fan_out), "queue"
    )
    return map_batches(
        with_levels,
        partial(
            map,
            partial(
                _split_into_pieces, window=window, grain=grain, stored_as=stored_as
            ),
        ),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, ids)`` rows, padding the ids to the window length."""
    padding = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    ids_expr = f"rpad(listagg(ids) WITHIN GROUP (ORDER BY offset), {window * ID_BYTES}, {padding})"
    return aggregate_by_keys(
        pieces, ["sequence_id"], n_tokens="sum(length)", ids=ids_expr
    )
