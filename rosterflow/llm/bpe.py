"""BPE encoding and decoding with streaming transducers whose state size is independent of text length.

The encoder follows Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023). Encoding and decoding
both run in the scan stage: there is no shuffle, and only the vocabulary is broadcast.
"""

import codecs
from collections.abc import Sequence
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame

from rosterflow.llm.batches import map_rows
from rosterflow.llm.documents import whole_text
from rosterflow.llm.vocabulary import ID_BYTES, Vocabulary

_CHUNK_SIZE = 1 << 14


class Encoder:
    """Streaming encoder that accepts chunks of any size and emits each token once later input cannot change it.

    It buffers the trailing characters whose pre-token boundaries are not yet final, plus at most one window
    of earlier bytes from an unfinished pre-token.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.unsplit = ""
        self.unmerged = b""

    def feed(self, chunk: str, last: bool = False) -> bytes:
        """Encode a chunk and return the packed token ids that are now final. If ``last`` is set, flush the rest."""
        vocabulary = self._vocabulary
        context = self._vocabulary.context
        pre_tokens = vocabulary.split(self.unsplit + chunk)
        pending, lookahead = "", ""
        while pre_tokens and not last and len(pending) + len(lookahead) < context:
            pending, lookahead = pre_tokens.pop(), pending + lookahead

        ids = b""
        if pre_tokens and self.unmerged:
            ids, self.unmerged = vocabulary.settle(
                self.unmerged + pre_tokens.pop(0).encode(), closed=True
            )
        ids += vocabulary.encode(pre_tokens)
        if len(pending) > 2 * context:
            # A pre-token this long is a run of one character class, so its suffix splits the same way as the full run.
            stable_ids, self.unmerged = vocabulary.settle(
                self.unmerged + pending[: -2 * context].encode(), closed=False
            )
            ids = ids + stable_ids
            pending = pending[-2 * context :]
        self.unsplit = pending + lookahead
        return ids


class Decoder:
    """Streaming decoder that accepts token ids in chunks and buffers only the bytes of an incomplete character."""

    def __init__(self, vocabulary: Vocabulary):
        self._token_bytes = vocabulary.token_bytes
        self.pending = b""

    def feed(self, ids: bytes, last: bool = False) -> str:
        """Decode a chunk of packed token ids and return the complete characters."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        data = self.pending + b"".join(map(self._token_bytes.get, tokens, repeat(b"")))
        text, consumed = codecs.utf_8_decode(data, "replace", last)
        self.pending = data[consumed:]
        return text


def encode_text(vocabulary: Vocabulary, text: str) -> bytes:
    """Encode a text into packed token ids, one chunk at a time."""
    feed = Encoder(vocabulary).feed
    return b"".join(
        feed(text[i : i + _CHUNK_SIZE], i + _CHUNK_SIZE >= len(text))
        for i in range(0, len(text), _CHUNK_SIZE)
    )


def decode_ids(vocabulary: Vocabulary, ids: bytes) -> str:
    """Decode packed token ids into text, one chunk at a time."""
    feed = Decoder(vocabulary).feed
    return "".join(
        feed(ids[i : i + _CHUNK_SIZE], i + _CHUNK_SIZE >= len(ids))
        for i in range(0, len(ids), _CHUNK_SIZE)
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row, returning the ``keep`` columns, ``ids`` (packed little-endian uint32) and ``n_tokens``.

    Token ids match the tokenizers library, with no added tokens and no truncation; a special token that appears
    in the text is encoded as its id. Null or empty text produces no tokens. Rows are processed independently, so null
    or duplicate document ids pass through and empty input gives empty output. Columns not in ``keep`` are ignored,
    and a ``keep`` column whose name conflicts with an output column is rejected.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(text: str) -> tuple[bytes, int]:
        ids = encode_text(broadcast_vocab.value, text)
        return ids, len(ids) // ID_BYTES

    return map_rows(docs, encode, [whole_text()], "ids binary, n_tokens bigint", keep)


def decode_documents(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's packed ``ids``, returning the ``keep`` columns and ``text``.

    Null ``ids`` decode to an empty string. As in the tokenizers library, unknown ids are skipped, invalid UTF-8
    is replaced with U+FFFD, and special tokens are decoded to their literal text.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return map_rows(
        encoded,
        lambda ids: [decode_ids(broadcast_vocab.value, ids or b"")],
        ["ids"],
        "text string",
        keep,
    )
