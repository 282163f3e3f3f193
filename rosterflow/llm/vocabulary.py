"""A byte-level BPE vocabulary, with pre-tokenization and byte-pair merging."""

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from functools import cache, cached_property, lru_cache
from itertools import chain, pairwise
from pathlib import Path

from tokenizers import Regex, pre_tokenizers

ID_BYTES = 4
# The byte-level pre-tokenizer separates runs of letters, numbers and whitespace, and splits off English contractions.
CHARACTER_CLASSES = (r"\p{L}", r"\p{N}", r"\s")
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_DEFAULT_FILE = "byte_bpe_50k.json"
_PRE_TOKEN_CACHE_SIZE = 1 << 20
# A pre-token boundary depends on fewer than this many characters on either side.
_SPLIT_CONTEXT = 5
# Vocabulary files encode these bytes as themselves, and all others as code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Unicode has no letters, numbers or spaces beyond its first four planes.
_UNICODE_PLANES = 4
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


def sufficient_lookahead(merges: Iterable[Sequence[str]]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    Compare the merges applied to a text and to an extension of it, rule by rule. They agree up to a frontier
    that starts at the end of the shorter text. A rule (left, right) moves the frontier back by the length of
    ``left``, and only if ``right`` follows the frontier; afterwards ``left`` or the merged token follows it.
    The lookahead is the longest chain of such moves that the rule order allows.
    """
    lookahead_by_token: dict[str, int] = {}
    for left, right in merges:
        lookahead_by_token[left] = lookahead_by_token[left + right] = max(
            lookahead_by_token.get(left, 0),
            lookahead_by_token.get(right, 0) + len(left),
        )
    return max(lookahead_by_token.values(), default=0)


@cache
def class_ranges(name: str, planes: int = _UNICODE_PLANES) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges of a character class within the first ``planes`` Unicode planes.

    The ranges come from the tokenizers library because Python uses a different Unicode version.
    """
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, planes << 16))))
    runs = pre_tokenizers.Split(
        Regex(f"{name}+"), "removed", invert=True
    ).pre_tokenize_str(characters)
    return [(ord(run[0]), ord(run[-1])) for run, _ in runs]


@cache
def _split_pattern(planes: int) -> re.Pattern:
    """Compile the byte-level pre-tokenizer regex for text within the first ``planes`` Unicode planes."""

    def format_ranges(name: str) -> str:
        return "".join(
            rf"\U{first:08x}-\U{last:08x}" for first, last in class_ranges(name, planes)
        )

    letter, number, space = map(format_ranges, CHARACTER_CLASSES)
    return re.compile(
        rf" ?[{letter}]+|'(?:{'|'.join(CONTRACTIONS)})| ?[{number}]+| ?[^{space}{letter}{number}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _split_plain(text: str) -> list[str]:
    # BMP-only character classes compile to bitmaps, which match three times as fast.
    return _split_pattern(
        1 if text.isascii() or not _NON_BMP_PATTERN.search(text) else _UNICODE_PLANES
    ).findall(text)


@lru_cache
def _get_id_packer(count: int) -> Callable[..., bytes]:
    return struct.Struct(f"<{count}I").pack


def _pack_ids(ids: list[int]) -> bytes:
    return _get_id_packer(len(ids))(*ids)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or any(
            [
                config.get("normalizer"),
                pre_tokenizer.get("add_prefix_space"),
                *map(model.get, unsupported_options),
            ]
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


class _BoundedCache(dict):
    """A size-bounded cache that memoizes a function's results for short strings."""

    def __init__(self, function: Callable[[str], bytes]):
        self._function = function

    def __missing__(self, key: str) -> bytes:
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        value = self._function(key)
        if len(key) <= 32:
            self[key] = value
        return value


class Vocabulary:
    """A vocabulary parsed from a tokenizers JSON file. Ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, config: dict):
        _validate_tokenizer_config(config)
        token_to_id = config["model"]["vocab"]
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }

        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_regex = "|".join(map(re.escape, sorted(self.specials, reverse=True)))
        self.special_pattern = re.compile(f"({special_regex or '(?!)'})")
        self.byte_ids = [
            token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]
        self._merged = [token_to_id[left + right] for left, right in merges]
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(token_to_id.values()) + 1)
        ]
        known_tokens = set(char_to_byte)
        for rank, (left, right) in enumerate(merges):
            if not {left, right} <= known_tokens or left + right in known_tokens:
                raise ValueError(
                    f"Merge {rank} must make a new token of earlier ones, or no lookahead suffices"
                )
            known_tokens.add(left + right)
            self._ranks[token_to_id[left]][token_to_id[right]] = rank

        self.token_bytes = {
            token_to_id[token]: bytes(map(char_to_byte.get, token))
            for token in known_tokens
        }
        self.token_bytes |= {
            token_id: text.encode() for text, token_id in self.specials.items()
        }
        self.lookahead = sufficient_lookahead(merges)
        self.window = self.lookahead + max(map(len, known_tokens))
        self.context = _SPLIT_CONTEXT + max(map(len, self.specials), default=0)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a vocabulary from ``path``, defaulting to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory."""
        config_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        )
        return cls(json.loads(config_path.read_text(encoding="utf-8")))

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_remembered"
        }

    def rules(self) -> list[tuple[int, int, int]]:
        """Return the merge rules in rank order, as (left, right, merged) token ids."""
        ranked = sorted(
            (rank, left, right)
            for left, ranks in enumerate(self._ranks)
            for right, rank in ranks.items()
        )
        return [(left, right, self._merged[rank]) for rank, left, right in ranked]

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens that concatenate back to the input. Each special token is one pre-token."""
        plain_text, *rest = self.special_pattern.split(text)
        pre_tokens = _split_plain(plain_text)
        for special_token, plain_text in zip(rest[::2], rest[1::2], strict=True):
            pre_tokens += [special_token, *_split_plain(plain_text)]
        return pre_tokens

    def encode(self, pre_tokens: Iterable[str]) -> bytes:
        """Encode complete pre-tokens as packed token ids."""
        return b"".join(map(self._remembered.__getitem__, pre_tokens))

    def settle(self, data: bytes, closed: bool) -> tuple[bytes, bytes]:
        """Encode one pre-token's bytes with a sliding window, returning the stable ids and the pending bytes.

        A full window is the lookahead plus the longest token's length, so each step emits at least one token.
        The final partial window is emitted only if the pre-token is complete (``closed``).
        """
        stable_ids, start = [], 0
        while len(data) - start > self.window:
            stable_end = start + self.window - self.lookahead
            for token in self._merge(data[start : start + self.window]):
                if start + len(self.token_bytes[token]) > stable_end:
                    break
                stable_ids.append(token)
                start += len(self.token_bytes[token])
        if closed:
            stable_ids += self._merge(data[start:])
            start = len(data)
        return _pack_ids(stable_ids), data[start:]

    @cached_property
    def _remembered(self) -> _BoundedCache:
        return _BoundedCache(self._encode_one)

    def _encode_one(self, pre_token: str) -> bytes:
        if pre_token in self.specials:
            return _pack_ids([self.specials[pre_token]])
        if len(data := pre_token.encode()) > self.window:
            return self.settle(data, closed=True)[0]
        return _pack_ids(self._merge(data))

    def _merge(self, data: bytes) -> list[int]:
        """Apply BPE merges to at most one window of bytes, lowest rank first and leftmost pair first on ties."""
        ranks = self._ranks
        merged_ids = self._merged
        byte_ids = self.byte_ids
        no_merge_rank = len(self._merged)
        tokens = [byte_ids[byte] for byte in data]
        pair_ranks = [
            ranks[left].get(right, no_merge_rank) for left, right in pairwise(tokens)
        ]
        while pair_ranks and (rank := min(pair_ranks)) < no_merge_rank:
            index = pair_ranks.index(rank)
            token = tokens[index] = merged_ids[rank]
            del tokens[index + 1], pair_ranks[index]
            if index > 0:
                pair_ranks[index - 1] = ranks[tokens[index - 1]].get(
                    token, no_merge_rank
                )
            if index < len(pair_ranks):
                pair_ranks[index] = ranks[token].get(tokens[index + 1], no_merge_rank)
        return tokens
