"""Vectorised byte-level BPE over an Arrow batch, for operators that need the token ids of complete texts.

Pre-tokenisation uses array operations. Distinct pre-tokens are looked up in a fixed-size cache, and all cache misses
are encoded together, one merge per step. No Python object is allocated per word.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from rosterflow.llm.vocabulary import (
    CHARACTER_CLASSES,
    CONTRACTIONS,
    Vocabulary,
    class_ranges,
)

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_TOMBSTONE = -1
# The cache takes 38 MB with two-byte token ids.
_CACHE_BITS, _CACHED_BYTES = 19, 24
# Odd 64-bit hash multipliers, one per eight bytes of a key.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class EncodedBatch(NamedTuple):
    """The concatenated token ``ids`` of all texts, and three offset arrays that each end with the total length.

    Text n spans pre-tokens ``first_pre_token[n]`` to ``first_pre_token[n + 1]`` (exclusive). Pre-token p
    starts at character ``first_char[p]`` of the concatenated texts, and at index ``first_id[p]`` of ``ids``.
    """

    ids: np.ndarray
    first_pre_token: np.ndarray
    first_char: np.ndarray
    first_id: np.ndarray


class _PreTokenCache:
    """Direct-mapped cache from short pre-tokens to the token starting at each byte. Collisions evict the old entry."""

    def __init__(self, id_range: int):
        self._keys = np.zeros((1 << _CACHE_BITS, len(_HASH_MULTIPLIERS)), np.uint64)
        self._tokens = np.zeros(
            (1 << _CACHE_BITS, _CACHED_BYTES), np.min_scalar_type(id_range)
        )

    @staticmethod
    def keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Build cache keys from each pre-token's leading bytes, padded with 0xFF, which never occurs in UTF-8."""
        padding = np.where(
            np.tri(_CACHED_BYTES + 1, _CACHED_BYTES, -1, bool), 0, 0xFF
        ).astype(np.uint8)
        return (
            _sliding_windows(data)[starts] | padding.take(sizes, axis=0, mode="clip")
        ).view(np.uint64)

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return ((keys ^ keys >> 32) @ _HASH_MULTIPLIERS >> (64 - _CACHE_BITS)).astype(
            np.intp
        )

    def find(
        self, keys: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of cache hits and the concatenated tokens of those hits."""
        slots = self._slots(keys)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1) & (
            sizes < _CACHED_BYTES
        )
        tokens = self._tokens.take(slots[is_hit], axis=0)[
            np.arange(_CACHED_BYTES) < sizes[is_hit, None]
        ]
        return is_hit, tokens.astype(np.int64) + _TOMBSTONE

    def add(self, keys: np.ndarray, tokens: np.ndarray, starts: np.ndarray) -> None:
        """Insert pre-tokens. They must be shorter than a key so that truncated longer ones cannot match them."""
        slots, first_indices = np.unique(self._slots(keys), return_index=True)
        self._keys[slots] = keys[first_indices]
        self._tokens[slots] = _sliding_windows(
            (tokens - _TOMBSTONE).astype(self._tokens.dtype)
        )[starts[first_indices]]


def _sliding_windows(values: np.ndarray) -> np.ndarray:
    return sliding_window_view(np.pad(values, (0, _CACHED_BYTES)), _CACHED_BYTES)


class BatchEncoder:
    """Array-based encoder that produces the same pre-tokens and ids as its ``Vocabulary``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._classes = np.full(0x110000, _OTHER, np.uint8)
        for class_id, name in zip(
            (_LETTER, _NUMBER, _SPACE), CHARACTER_CLASSES, strict=True
        ):
            for first, last in class_ranges(name):
                self._classes[first : last + 1] = class_id
        self._byte_ids = np.array(vocabulary.byte_ids)
        left, right, self._merged = (
            np.array(vocabulary.rules(), np.int64).reshape(-1, 3).T
        )
        self._id_range = max(vocabulary.token_bytes) + 1
        self._pairs = pd.Index(left * self._id_range + right)

    def encode(self, texts: list[str]) -> EncodedBatch:
        """Encode a batch of texts. Intermediate arrays use about twenty times the memory of the input."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        special_spans = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts, text_offsets.tolist(), strict=False)
            for match in self.vocabulary.special_pattern.finditer(text)
        ]
        first_char = self._cuts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"),
            text_offsets,
            special_spans,
        )

        data = joined.encode()
        first_byte = np.flatnonzero(
            np.r_[np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True]
        )[first_char]
        buffers = [None, pa.py_buffer(first_byte), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_string(), len(first_byte) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_distinct(pre_tokens.dictionary).take(pre_tokens.indices)
        first_id = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
        return EncodedBatch(
            ids.flatten().to_numpy(),
            np.searchsorted(first_char, text_offsets),
            first_char,
            first_id,
        )

    @cached_property
    def _cache(self) -> _PreTokenCache:
        return _PreTokenCache(self._id_range)

    def _cuts(
        self,
        code_points: np.ndarray,
        text_offsets: np.ndarray,
        special_spans: list[tuple[int, int]],
    ) -> np.ndarray:
        """Return pre-token start offsets in code points. No rule crosses a text or special token boundary."""
        classes = self._classes.take(code_points)
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[
            np.array(special_spans, int)
        ] = True
        is_start = np.zeros_like(is_hard_boundary)
        is_start[1:-1] = classes[1:] != classes[:-1]

        # Split the last whitespace character before a word from its run, and attach it to the word if it is a space.
        last_spaces = np.flatnonzero(
            is_start[1:-1] & (classes[:-1] == _SPACE) & ~is_hard_boundary[1:-1]
        )
        is_start[last_spaces], is_start[last_spaces + 1] = True, code_points[
            last_spaces
        ] != ord(" ")
        is_start |= is_hard_boundary

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def _encode_distinct(self, pre_tokens: pa.LargeStringArray) -> pa.LargeListArray:
        """Return each pre-token's ids. Special tokens and runs longer than the window fall back to the vocabulary."""
        vocabulary = self.vocabulary
        sizes = pc.binary_length(pre_tokens).to_numpy()
        starts = np.r_[0, np.cumsum(sizes)]
        data = np.frombuffer(pre_tokens.buffers()[2] or b"", np.uint8, starts[-1])
        is_special = pc.is_in(
            pre_tokens, pa.array(list(vocabulary.specials), pa.large_string())
        )
        needs_fallback = is_special.to_numpy(zero_copy_only=False) | (
            sizes > vocabulary.window
        )

        tokens = self._byte_ids.take(data)
        keys = _PreTokenCache.keys(data, starts[:-1], sizes)
        is_hit, cached_tokens = self._cache.find(keys, sizes)
        tokens[np.repeat(is_hit, sizes)] = cached_tokens
        needs_merge = ~is_hit & ~needs_fallback
        self._merge(
            tokens, np.flatnonzero(np.repeat(needs_merge, sizes)), sizes[needs_merge]
        )
        cacheable = np.flatnonzero(needs_merge & (sizes < _CACHED_BYTES))
        self._cache.add(keys[cacheable], tokens, starts[cacheable])

        for i in np.flatnonzero(needs_fallback):
            ids = np.frombuffer(vocabulary.encode([pre_tokens[i].as_py()]), "<u4")
            tokens[starts[i] : starts[i + 1]] = np.r_[
                ids, np.full(sizes[i] - len(ids), _TOMBSTONE)
            ]
        remaining = np.flatnonzero(tokens != _TOMBSTONE)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(remaining, starts), tokens[remaining].astype(np.uint32)
        )

    def _merge(self, tokens: np.ndarray, active: np.ndarray, sizes: np.ndarray) -> None:
        """Apply BPE merges in place. ``active`` holds the token positions of unfinished pre-tokens, ``sizes`` their lengths."""
        no_merge_rank = len(self._merged)
        ranks = np.zeros_like(tokens)

        def rank_pairs(left: np.ndarray, right: np.ndarray) -> None:
            rule_indices = self._pairs.get_indexer(
                tokens[left] * self._id_range + tokens[right]
            )
            ranks[left] = np.where(rule_indices < 0, no_merge_rank, rule_indices)

        rank_pairs(active[:-1], active[1:])
        ranks[active[np.cumsum(sizes) - 1]] = no_merge_rank
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            # Pack the position into the low bits so that the minimum is the leftmost pair with the lowest rank.
            best = np.minimum.reduceat(
                ranks[active] << 32 | np.arange(len(active)), starts
            )
            can_merge = best >> 32 < no_merge_rank
            keep_mask = np.repeat(can_merge, sizes)
            best = best[can_merge]
            starts = starts[can_merge]
            sizes = sizes[can_merge] - 1
            pos = best & 0xFFFFFFFF
            tokens[active[pos]], tokens[active[pos + 1]], ranks[active[pos]] = (
                self._merged[best >> 32],
                _TOMBSTONE,
                no_merge_rank,
            )
            with_prev = pos[pos > starts]
            with_next = pos[pos + 1 < starts + sizes]
            rank_pairs(
                active[np.r_[with_prev - 1, with_next]],
                active[np.r_[with_prev, with_next + 2]],
            )
            keep_mask[pos + 1] = False
            active = active[keep_mask]
