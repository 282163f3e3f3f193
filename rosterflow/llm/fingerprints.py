"""Merkle trees for diffing documents: equal roots mean equal texts, and differing branches locate the edits.

Each leaf is a paragraph, defined as one line. Sections use content-defined chunking: a section ends at an empty line
or after a paragraph selected by its digest, so an insertion changes one section without affecting later ones. Each
leaf also stores a short hash per sentence, to locate edits within a long paragraph. Trees are built in the scan stage
and are smaller than the prose they describe, so versions are compared without the original texts.
"""

import re
import struct
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from operator import itemgetter

from pyspark.sql import DataFrame
from xxhash import xxh3_64_digest

from rosterflow.llm.batches import map_columns, map_rows
from rosterflow.llm.documents import whole_text

_PARAGRAPH_SCHEMA = "struct<digest: binary, start: int, length: int, sentences: binary>"
_TREE_SCHEMA = f"struct<root: string, sections: array<struct<digest: binary, paragraphs: array<{_PARAGRAPH_SCHEMA}>>>>"
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"
_COMPARISON_SCHEMA = f"struct<equal: boolean, likeness: double, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}>"
_MEAN_SECTION_PARAGRAPHS = 4
# Sentences are delimited by one space, as paragraphs are by one newline. Each sentence is stored as (hash, length).
_SENTENCE_BREAK = re.compile(r" (?<=[.!?] )")
_SENTENCE_STRUCT = struct.Struct("<8sI")


def _hash_children(level: bytes, children: list[dict]) -> bytes:
    # Prefix the level name for domain separation, so that a text cannot be mistaken for a list of digests.
    return sha256(level + b"".join(child["digest"] for child in children)).digest()


def _pack_sentences(line: str) -> bytes:
    return b"".join(
        [
            _SENTENCE_STRUCT.pack(xxh3_64_digest(sentence.encode()), len(sentence))
            for sentence in _SENTENCE_BREAK.split(line)
        ]
    )


def _unpack_sentences(paragraph: dict) -> Iterator[dict]:
    start = paragraph["start"]
    for digest, length in _SENTENCE_STRUCT.iter_unpack(paragraph["sentences"]):
        yield {"digest": digest, "start": start, "length": length}
        start += length + 1


def _build_sections(text: str) -> Iterator[dict]:
    paragraphs, start = [], 0
    for line in text.split("\n"):
        digest = sha256(b"paragraph" + line.encode()).digest()
        paragraphs.append(
            {
                "digest": digest,
                "start": start,
                "length": len(line),
                "sentences": _pack_sentences(line),
            }
        )
        start += len(line) + 1
        if not line or digest[0] % _MEAN_SECTION_PARAGRAPHS == 0 or start > len(text):
            yield {
                "digest": _hash_children(b"section", paragraphs),
                "paragraphs": paragraphs,
            }
            paragraphs = []


def _build_tree(text: str) -> dict:
    sections = list(_build_sections(text))
    return {"root": _hash_children(b"document", sections).hex(), "sections": sections}


def _find_unmatched_nodes(nodes: list[dict], other_nodes: list[dict]) -> Iterator[dict]:
    """Yield the multiset difference ``nodes - other_nodes`` by digest, matching the earliest nodes first."""
    remaining_counts = Counter(other["digest"] for other in other_nodes)
    for node in nodes:
        remaining_counts[node["digest"]] -= 1
        if remaining_counts[node["digest"]] < 0:
            yield node


def _diff_sentences(old: dict, new: dict) -> tuple[list[dict], list[dict]]:
    """Return the removed and added sentences, descending level by level into unmatched branches only."""
    old_nodes, new_nodes = [old], [new]
    for get_children in (
        itemgetter("sections"),
        itemgetter("paragraphs"),
        _unpack_sentences,
    ):
        old_nodes, new_nodes = (
            [child for node in nodes for child in get_children(node)]
            for nodes in (old_nodes, new_nodes)
        )
        old_nodes, new_nodes = list(_find_unmatched_nodes(old_nodes, new_nodes)), list(
            _find_unmatched_nodes(new_nodes, old_nodes)
        )
    return old_nodes, new_nodes


def _merge_spans(sentences: list[dict]) -> list[dict]:
    """Merge adjacent sentences into contiguous spans."""
    spans: list[dict] = []
    for sentence in sentences:
        if spans and spans[-1]["start"] + spans[-1]["length"] + 1 == sentence["start"]:
            spans[-1]["length"] += sentence["length"] + 1
        else:
            spans.append({"start": sentence["start"], "length": sentence["length"]})
    return spans


def _text_length(tree: dict) -> int:
    last_paragraph = tree["sections"][-1]["paragraphs"][-1]
    return last_paragraph["start"] + last_paragraph["length"] + 1


def _diff_trees(old: dict | None, new: dict | None) -> dict:
    old = old or _build_tree("")
    new = new or _build_tree("")
    if old["root"] == new["root"]:
        return {"equal": True, "likeness": 1.0, "removed": [], "added": []}
    removed, added = map(_merge_spans, _diff_sentences(old, new))
    changed_chars = sum(span["length"] + 1 for span in removed + added)
    return {
        "equal": False,
        "likeness": 1 - changed_chars / (_text_length(old) + _text_length(new)),
        "removed": removed,
        "added": added,
    }


def build_merkle_trees(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), **text_columns: str
) -> DataFrame:
    """Return the ``keep`` columns and a Merkle tree for each of ``text_columns`` (by default ``tree="text"``).

    A tree's ``root`` field is the hex-encoded document fingerprint. Null text is treated as an empty string, which has
    one empty paragraph. Long texts are hashed in full, paragraph by paragraph, and tree size grows linearly. Rows are
    processed independently, so null or duplicate ids pass through and empty input gives empty output. Columns not in
    ``keep`` are ignored, and a ``keep`` column whose name conflicts with an output column is rejected.
    """
    text_columns = text_columns or {"tree": "text"}
    output_schema = ", ".join(f"{name} {_TREE_SCHEMA}" for name in text_columns)
    return map_rows(
        docs,
        lambda *values: map(_build_tree, values),
        [*map(whole_text, text_columns.values())],
        output_schema,
        keep,
    )


def compare_trees(
    df: DataFrame, old: str, keep: Sequence[str] = ("doc_id",), **new: str
) -> DataFrame:
    """Return the ``keep`` columns and a comparison of the tree column ``old`` with each tree column in ``new``.

    Each comparison has ``equal``; ``removed`` and ``added``, the spans (in 0-based code points) of sentences found
    only in the old or only in the new text; and ``likeness``, the fraction of both texts outside those spans,
    counting one space or newline per sentence. A moved sentence is not reported as an edit, although it changes
    the root. A null tree is treated as the tree of an empty string.
    """
    output_schema = ", ".join(f"{name} {_COMPARISON_SCHEMA}" for name in new)

    def compare(old_tree: dict | None, *new_trees: dict | None) -> list[dict]:
        return [_diff_trees(old_tree, new_tree) for new_tree in new_trees]

    return map_rows(df, compare, [old, *new.values()], output_schema, keep)


def compare_texts(
    df: DataFrame, old: str, keep: Sequence[str] = ("doc_id",), **new: str
) -> DataFrame:
    """Compare text columns as in :func:`compare_trees`, building the trees locally within each task.

    Returns the ``keep`` columns, the ``root`` of the ``old`` text, and for each name in ``new`` its comparison and its
    root as ``<name>_root``. Trees from the previous row are cached, so each text in an ordered version history is
    hashed once. Edge cases are handled as in :func:`build_merkle_trees`.
    """
    output_schema = ", ".join(
        [
            "root string",
            *(f"{name} {_COMPARISON_SCHEMA}, {name}_root string" for name in new),
        ]
    )

    def compare(*columns: list[str]) -> Iterator[list]:
        build_tree_cached = lru_cache(2 * len(columns))(_build_tree)
        for texts in zip(*columns, strict=True):
            old_tree, *new_trees = map(build_tree_cached, texts)
            yield [
                old_tree["root"],
                *(
                    value
                    for new_tree in new_trees
                    for value in (_diff_trees(old_tree, new_tree), new_tree["root"])
                ),
            ]

    return map_columns(
        df, compare, [*map(whole_text, [old, *new.values()])], output_schema, keep
    )
