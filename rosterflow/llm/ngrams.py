"""Hashed n-gram feature extraction over tokens and word shapes."""

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

# Longer texts are processed in chunks of this many bytes, extended to the next token boundary.
_STRETCH = 1 << 20
# A shape trigram depends on this many tokens before its last token.
_CONTEXT_TOKENS = 4
_SPACE, _WORD, _MARK, _LINE_END = range(4)
_HASHED_POSITIONS = 16
_LENGTH_BUCKET_BOUNDS = np.array([2, 4, 7, 13, 25])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _kind(byte: bytes) -> int:
    if byte.isspace():
        return _LINE_END if byte == b"\n" else _SPACE
    return _WORD if byte.isalnum() or not byte.isascii() else _MARK


_BYTES = [bytes([value]) for value in range(256)]
_BYTE_CLASSES = np.array([_kind(byte) for byte in _BYTES], np.uint8)
_CASE_FLAGS = np.array(
    [byte.islower() + 2 * byte.isupper() + 4 * byte.isdigit() for byte in _BYTES],
    np.uint8,
)
_BYTE_RUN_PATTERN = re.compile(
    b"|".join(
        b"[%s]+"
        % re.escape(bytes(np.flatnonzero(_BYTE_CLASSES == byte_class).tolist()))
        for byte_class in range(4)
    )
)
# Case-insensitive tabulation hashing: a fixed random value for each (position in token, byte) pair.
_TABULATION_TABLE = (
    np.random.PCG64(0)
    .random_raw((_HASHED_POSITIONS, 256))[:, list(b"".join(_BYTES).lower())]
    .ravel()
)


def _extract_token_features(data: np.ndarray) -> np.ndarray:
    """Return two rows: token hashes and shape codes (case/digit flags plus length bucket, or 0 for non-words)."""
    byte_classes = _BYTE_CLASSES[data]
    bounds = np.concatenate(
        [[0], np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1, [len(data)]]
    )
    starts = bounds[:-1]
    lengths = bounds[1:] - bounds[:-1]
    positions = (np.arange(len(data)) - starts.repeat(lengths)) & (
        _HASHED_POSITIONS - 1
    )
    token_hashes = np.add.reduceat(_TABULATION_TABLE[positions * 256 + data], starts)
    shape_codes = (
        np.bitwise_or.reduceat(_CASE_FLAGS[data], starts)
        + 8 * _LENGTH_BUCKET_BOUNDS.searchsorted(lengths, "right")
        + 1
    )
    return np.array(
        [token_hashes, shape_codes * (byte_classes[starts] == _WORD)], np.uint64
    ).compress(byte_classes[starts] != _SPACE, axis=1)


def _compute_word_shapes(
    token_hashes: np.ndarray, shape_codes: np.ndarray
) -> np.ndarray:
    """Combine each word's shape code with flags for which of the two preceding tokens it repeats.

    Shapes let a model generalize patterns such as all caps or repeated words instead of learning them per word.
    """
    shapes = shape_codes.astype(np.int64)
    shapes[1:] += 64 * (token_hashes[1:] == token_hashes[:-1])
    shapes[2:] += 128 * (token_hashes[2:] == token_hashes[:-2])
    return np.where(shape_codes, shapes.astype(np.uint64), ~token_hashes)


def _hash_ngrams(
    items: np.ndarray, longest: int, context_size: int
) -> Iterator[np.ndarray]:
    """Yield feature indices of the n-grams that end after the context carried over from the previous chunk."""
    hashes = items * _HASH_MULTIPLIER
    for n in range(1, longest + 1):
        yield (hashes[max(context_size - n + 1, 0) :] >> (64 - FEATURE_BITS)).astype(
            np.int32
        )
        hashes = ((hashes ^ (hashes >> 29))[:-1] + items[n:]) * _HASH_MULTIPLIER


def _iter_chunk_ngrams(data: bytes) -> Iterator[np.ndarray]:
    start, context = 0, np.zeros((2, 0), np.uint64)
    while start < len(data):
        end = _BYTE_RUN_PATTERN.match(data, min(start + _STRETCH, len(data)) - 1).end()
        token_features = np.concatenate(
            [
                context,
                _extract_token_features(
                    np.frombuffer(data, np.uint8, end - start, start)
                ),
            ],
            axis=1,
        )
        context_size = context.shape[1]
        ngrams = np.sort(
            np.concatenate(
                [
                    *_hash_ngrams(token_features[0], 2, context_size),
                    *_hash_ngrams(
                        _compute_word_shapes(*token_features), 3, context_size
                    ),
                ]
            )
        )
        yield np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])
        start = end
        context = token_features[:, -_CONTEXT_TOKENS:]


def extract_ngram_features(text: str) -> np.ndarray:
    """Return the distinct feature indices of a text: token 1- and 2-grams, and shape 1- to 3-grams.

    Tokens are words, runs of punctuation, and newlines. A newline is prepended to every text, so even an empty
    text has a feature. The result does not depend on chunk boundaries.
    """
    return reduce(np.union1d, _iter_chunk_ngrams(b"\n" + text.encode()))
