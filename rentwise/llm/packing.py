"""Pack tokenized examples into training sequences with several limits at once.

Tokens, segments and loss-bearing tokens are the dimensions of a vector bin packing: a
sequence takes the example whose demands point most in the direction of the room it has left.
"""

from __future__ import annotations

import os
import struct
import sys
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import repeat
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose ids a worker process remembers.
WORDS_KEPT = 1_000_000
#: Fewest examples among which a sequence may choose.
WINDOW = 128


class Limits(NamedTuple):
    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """Tokens ``start`` to ``end`` of an example, placed at ``offset`` of a sequence."""

    example: int
    start: int
    end: int
    sequence: int
    offset: int


class SequencePacker:
    """Places examples one after another; ``add`` and ``finish`` return the pieces of full sequences.

    The last ``loss_tokens`` of an example's tokens bear loss, as an answer after its prompt. Of
    the waiting examples that fit whole, the one with the largest dot product of demand and room,
    both as parts of the limits, comes next. When none fits, the largest is cut to fill the
    sequence. A sequence of a power of two needs no padding, so the last ones are made that long.
    All others are closed only once ``window`` examples wait that together reach one of the limits, so
    short examples fill them too; hardly more than the larger of ``window`` and the segment limit ever wait.
    """

    def __init__(self, limits: Limits = Limits(), window: int = WINDOW):
        self.limits, self.window = np.array(limits, dtype=float), window
        self.waiting = np.zeros((window, 4), dtype=np.int64)  # example, start, end, where its loss begins
        self.demand = np.zeros((window, 3))  # all zero where a place is free
        self.free = list(range(window))
        self.sequence = 0

    def _place(self, k: int, start: int) -> None:
        """The example at place k now begins at ``start``."""
        _, _, end, loss_from = self.waiting[k].tolist()
        self.waiting[k, 1] = start
        self.demand[k] = (end - start, 1, max(0, end - max(start, loss_from))) if start < end else 0
        if start == end:
            self.free.append(k)

    def add(self, example: int, tokens: int, loss_tokens: int | None = None) -> list[Piece]:
        if not tokens:
            return []
        if not self.free:
            self.free = list(range(len(self.waiting), 2 * len(self.waiting)))
            self.waiting = np.vstack([self.waiting, np.zeros_like(self.waiting)])
            self.demand = np.vstack([self.demand, np.zeros_like(self.demand)])
        k = self.free.pop()
        self.waiting[k] = (example, 0, tokens, 0 if loss_tokens is None else tokens - loss_tokens)
        self._place(k, 0)
        done = []
        while self.demand[k, 0] >= self.limits[0] or self._enough_wait():
            done += self._fill(int(self.limits[0]))
        return done

    def _enough_wait(self) -> bool:
        return len(self.waiting) - len(self.free) >= self.window and bool((self.demand.sum(axis=0) >= self.limits).any())

    def finish(self) -> list[Piece]:
        done = []
        while tokens := int(self.demand[:, 0].sum()):
            done += self._fill(min(int(self.limits[0]), 1 << (tokens.bit_length() - 1)))
        return done

    def _fill(self, length: int) -> list[Piece]:
        limit = np.array([length, *self.limits[1:]])
        room, pieces = limit.copy(), []
        while room[0] and room[1]:
            scores = self.demand @ (room / limit**2)
            scores[(self.demand > room).any(axis=1)] = 0
            k = int(scores.argmax())
            if not scores[k]:
                k = int(self.demand[:, 0].argmax())
            example, start, end, loss_from = self.waiting[k].tolist()
            cut = int(min(end, start + room[0], max(start, loss_from) + room[2]))
            if cut == start or not self.demand[k, 0]:
                break
            pieces.append(Piece(example, start, cut, self.sequence, length - int(room[0])))
            room -= (cut - start, 1, max(0, cut - max(start, loss_from)))
            self._place(k, cut)
        self.sequence += 1
        return pieces


class WordIds(dict):
    """Ids of words, as little-endian unsigned 32-bit numbers, by their UTF-8 bytes.

    Each word is encoded when it is first asked for. A stop or comma after a letter or digit is
    encoded apart from it, as the tokenizer does, so "end" and "end." share their work.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.plain = True
        self.plain = all(self._encode(w) == self._direct(w) for w in ("plain", "größe", "être"))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        text = word.decode()
        written = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).lower()
        if text[-1] in ".," and written[-2:-1].isalnum():
            found = self[word[:-1]] + self[word[-1:]]
        elif self.plain and written.isalpha() and "\u03a3" not in text:
            found = self._direct(written)
        else:
            found = self._encode(text)
        self[word] = found
        return found

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _direct(self, written: str) -> bytes:
        """As ``_encode`` for a word of composed lower-case letters, without the steps that only matter to others."""
        if not written.isascii():
            written = "".join(map(BYTE_LETTERS.__getitem__, written.encode().decode("latin-1")))
        found = [t.id for t in self.tokenizer.model.tokenize(written)]
        return struct.pack(f"<{len(found)}I", *found)


def _byte_letters() -> dict[str, str]:
    """How byte-level vocabularies write bytes: visible Latin-1 characters as they are, the others from U+0100 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
    return {chr(b): chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}


BYTE_LETTERS = _byte_letters()


def word_ids(path: str) -> WordIds:
    """The one ``WordIds`` of a worker process for a tokenizer file, which later tasks use again."""
    shared = vars(sys.modules.setdefault("rentwise_worker", ModuleType("rentwise_worker")))
    if path not in shared:
        shared[path] = WordIds(path)
    return shared[path]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize ``docs`` and pack them; every token of a document bears loss, except those of its prompt.

    A document's ids are those of its prompt, if ``prompt_col`` names one, those of its text, then ``end_id``. The tokenizer must drop white space
    and never join characters over it, so that a text's ids are those of its words. Returns one row per piece: the
    document's id, ``start`` (its ids before the piece), ``length``, ``ids`` (little-endian unsigned
    32-bit numbers), ``ids_crc32`` (their checksum), ``doc_tokens`` (all its ids), ``sequence_id``
    and ``offset`` (the piece's place in the sequence). Each id lies in exactly one piece. NULL and
    empty texts hold ``end_id`` alone; repeated rows are packed one by one. Each task packs the
    rows it reads, with a bounded number waiting, so nothing is shuffled.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    closing = np.array([end_id], dtype="<u4").tobytes()
    schema = "id {}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, packer = word_ids(tokenizer_path), SequencePacker(limits)
        first = TaskContext.get().partitionId() << 40
        open_docs: dict[int, list] = {}  # ids, name, tokens not placed yet
        n = 0

        def rows(pieces: list[Piece], names: pa.DataType) -> pa.RecordBatch:
            out = []
            for p in pieces:
                doc = open_docs[p.example]
                part = doc[0][4 * p.start : 4 * p.end]
                out.append((doc[1], p.start, p.end - p.start, part, zlib.crc32(part), len(doc[0]) // 4, first + p.sequence, p.offset))
                doc[2] -= p.end - p.start
                if not doc[2]:
                    del open_docs[p.example]
            cells = list(zip(*out, strict=True))
            types = [names, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cells, types, strict=True)], names=COLUMNS)

        names = pa.null()
        for batch in batches:
            names, pieces = batch.column(0).type, []
            texts = batch.column(1).cast(pa.binary())
            prompts = batch.column(2).cast(pa.binary()) if prompt_col else repeat(pa.scalar(b""), len(texts))
            for name, text, prompt in zip(batch.column(0).to_pylist(), texts, prompts, strict=True):
                asked = b"".join(map(known.__getitem__, (prompt.as_py() or b"").split()))
                ids = asked + b"".join(map(known.__getitem__, (text.as_py() or b"").split())) + closing
                open_docs[n] = [ids, name, len(ids) // 4]
                pieces += packer.add(n, len(ids) // 4, (len(ids) - len(asked)) // 4)
                n += 1
                if len(pieces) >= 4096:
                    yield rows(pieces, names)
                    pieces = []
            if pieces:
                yield rows(pieces, names)
        if pieces := packer.finish():
            yield rows(pieces, names)

    prompts = [F.col(prompt_col).alias("prompt")] if prompt_col else []
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *prompts)
    return texts.mapInArrow(pack, schema.format(kind)).withColumnRenamed("id", id_col)


COLUMNS = ["id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
