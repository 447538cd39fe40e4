"""SentencePiece encoding and decoding of text columns.

SentencePiece writes a space as a marker. Where no piece has a marker behind
another character, pieces never cross from one marked word (markers and what
follows them) into the next, so a text's ids are the ids of its marked words in
order. Each different word is segmented once, into a table of words and ids, and
the ids are joined back by the words' positions. Every task keeps a table of its
own: a shared one would send all texts through a shuffle to save little work.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from squadstats.llm.arrays import list_array, list_rows, text_slices

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def read_model(model_file: str) -> bytes:
    """A model's content; fails for models whose words can't be segmented on their own."""
    model = Path(model_file).read_bytes()
    pieces = load_pieces(model)
    crossing = [p for p in map(pieces.id_to_piece, range(pieces.get_piece_size())) if MARKER in p.lstrip(MARKER)]
    if crossing:
        raise ValueError(f"Pieces of {model_file} cross word markers: {crossing[:3]}")
    if pieces.normalize(" ﬁ  x ") != f"{MARKER}{MARKER}ﬁ{MARKER}{MARKER}x{MARKER}":
        raise ValueError(f"{model_file} changes texts before it segments them")
    return model


def marked_words(text: str) -> list[str]:
    """The words of a text, each behind its markers; an empty text has none."""
    return MARKED_WORD.findall(MARKER + text.replace(" ", MARKER)) if text else []


class PieceTable:
    """Ids by marked word. The table starts anew once its words have ``most_letters``
    characters together, so its memory is bounded."""

    def __init__(self, model: bytes, most_letters: int = 2_000_000):
        self.pieces = load_pieces(model)
        self.marker_alone = [self.pieces.piece_to_id(MARKER)]
        self.ids: dict[str, bytes] = {}  # 32-bit integers
        self.letters, self.most_letters = 0, most_letters

    def segment(self, words: list[str]) -> None:
        """Adds the ids of different words that the table lacks."""
        # The library itself puts the first marker before every text that isn't empty.
        found = self.pieces.encode([word[1:].replace(MARKER, " ") for word in words], num_threads=1)
        self.ids.update(zip(words, (array("i", ids or self.marker_alone).tobytes() for ids in found)))
        self.letters += sum(map(len, words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids."""
        words = [marked_words(text) for text in texts]
        if self.letters > self.most_letters:
            self.ids.clear()
            self.letters = 0
        self.segment(list(set().union(*words).difference(self.ids)))
        return [np.frombuffer(b"".join(map(self.ids.__getitem__, found)), np.int32) for found in words]


def encode_texts(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``pieces``: the ids of each whole text, without begin and end ids.

    Null and empty texts have no ids. Repeated rows stay, an empty table stays
    empty, and a column ``pieces`` of ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_file))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTable(shared.value)
        for texts in text_slices(batches):
            yield list_array(table.encode(texts), pa.int32())

    return docs.withColumn("pieces", encode(F.coalesce(F.col(f"`{text_column}`"), F.lit(""))))


def decode_pieces(encoded: DataFrame, model_file: str, pieces_column: str = "pieces") -> DataFrame:
    """``encoded`` with ``decoded``: the text of each row's ids.

    No ids and null give an empty text. Markers that a text itself held come
    back as spaces. A column ``decoded`` of ``encoded`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model_file))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = load_pieces(shared.value)
        for rows in batches:
            yield pa.array([pieces.decode(ids.tolist()) if len(ids) else "" for ids in list_rows(rows)], pa.string())

    return encoded.withColumn("decoded", decode(F.coalesce(F.col(f"`{pieces_column}`"), F.array().cast("array<int>"))))
