"""Remove passages that an earlier document, or an earlier part of the same one, already holds.

A passage of ``window`` words holds a shorter run of words chosen by its content alone, its
anchor. Equal passages have equal anchors, so only text around anchors that occur twice can
repeat. This text is cut at its anchors and dealt out by them in shards. Each shard reads its
pieces in corpus order against a suffix automaton of those before, which tells for each word the
longest run ending there that has been seen: runs of ``window`` words and more are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.tables import saved

#: Words in an anchor for passages of 20 words; a passage must be longer.
ANCHOR_WORDS = 10
#: Largest filter of repeated anchors that tasks hold, in bits (32 MB).
MOST_FILTER_BITS = 1 << 28
#: Distinct pieces in a shard; an anchor with more than this share of them is split by window.
SHARD_PIECES, ANCHOR_PIECES = 20_000, 1_000
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Pieces(NamedTuple):
    """A text cut at its anchors: piece k holds the windows from ``first[k]`` to before ``first[k + 1]``."""

    words: list[bytes]
    first: np.ndarray
    anchors: np.ndarray


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> 31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> 29)


#: A number for each byte that adds up to a word's; blanks add nothing.
BYTE_NUMBERS = np.where(BLANK, 0, _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit number for each word. Equal words have equal numbers; so may words of the same letters."""
    codes = np.frombuffer(text, dtype=np.uint8)
    inside = ~BLANK[codes]
    inside[1:] &= BLANK[codes[:-1]]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    return _mixed(np.add.reduceat(BYTE_NUMBERS[codes], starts) + codes[starts])


def cut_at_anchors(text: bytes, window: int) -> Pieces | None:
    """None for a text shorter than a window."""
    hashes = word_hashes(text)
    if len(hashes) < window:
        return None
    runs = hashes[: len(hashes) - ANCHOR_WORDS + 1].copy()
    for k in range(1, ANCHOR_WORDS):
        runs *= np.uint64(0x100000001B3)
        runs += hashes[k : k + len(runs)]
    runs = _mixed(runs)
    choice = np.lib.stride_tricks.sliding_window_view(runs, window - ANCHOR_WORDS + 1).argmin(axis=1)
    at = choice + np.arange(len(choice))
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return Pieces(text.split(), np.append(first, len(at)), runs[at[first]].view(np.int64))


class SuffixAutomaton:
    """All runs of words read so far. ``read`` returns the longest run ending at the new word that was there before."""

    def __init__(self):
        self.after: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        self.start_piece()

    def start_piece(self) -> None:
        """The next word does not follow the last one."""
        self.end = self.at = self.matched = 0

    def read(self, word: bytes) -> int:
        after, link, length = self.after, self.link, self.length
        at, matched = self.at, self.matched
        while at and word not in after[at]:
            at = link[at]
            matched = length[at]
        if word in after[at]:
            at, matched = after[at][word], matched + 1
        self.end = self._extend(word)
        # A split may have moved the shorter runs of a state to a copy of it.
        while at and length[link[at]] >= matched:
            at = link[at]
        self.at, self.matched = at, matched
        return matched

    def _extend(self, word: bytes) -> int:
        after, link, length = self.after, self.link, self.length
        p = self.end
        if word in after[p]:
            q = after[p][word]
            return q if length[q] == length[p] + 1 else self._copy(p, q, word)
        new = len(after)
        after.append({})
        length.append(length[p] + 1)
        link.append(0)
        while p >= 0 and word not in after[p]:
            after[p][word] = new
            p = link[p]
        if p >= 0:
            q = after[p][word]
            link[new] = q if length[q] == length[p] + 1 else self._copy(p, q, word)
        return new

    def _copy(self, p: int, q: int, word: bytes) -> int:
        after, link, length = self.after, self.link, self.length
        copy = len(after)
        after.append(dict(after[q]))
        length.append(length[p] + 1)
        link.append(link[q])
        link[q] = copy
        while p >= 0 and after[p].get(word) == q:
            after[p][word] = copy
            p = link[p]
        return copy


def may_overlap(words: list[bytes], window: int) -> bool:
    """Whether a run of ``window`` words may come twice in ``words``; each word of the second would be a repeated one."""
    return len(words) - len(set(words)) >= window


def drop_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out every word that lies in a run of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one. Runs are
    judged on the texts as they come, not on what is left. Words are parted by ASCII white
    space and compared exactly. Returns for each row its id, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by blanks. A NULL text has no words. Rows that share an id are
    one document and should share their text; a NULL id comes before all others.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = (cut_at_anchors(t.as_py() or b"", window) for t in batch.column(0).cast(pa.binary()))
            found = [c.anchors for c in cut if c]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found) if found else [], pa.int64())], names=["anchor"])

    counted = texts.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count()
    repeated = saved(counted.where("count > 1").select("anchor"))
    size = min(MOST_FILTER_BITS, 1 << max(10, (8 * repeated.count()).bit_length()))
    bit = F.pmod("anchor", F.lit(size))
    words = repeated.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(anchor, {size}L) & 63))")).alias("bits")).toArrow()
    marked = np.zeros(size // 64, dtype=np.int64)
    marked[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    marks = docs.sparkSession.sparkContext.broadcast(marked)

    def may_repeat(pieces: Pieces) -> np.ndarray:
        places = pieces.anchors % size
        return (marks.value[places >> 6] >> (places & 63)) & 1 == 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, rows = [], []
            for n, text in enumerate(batch.column(1).cast(pa.binary())):
                if pieces := cut_at_anchors(text.as_py() or b"", window):
                    for k in np.flatnonzero(may_repeat(pieces)).tolist():
                        start, end = int(pieces.first[k]), int(pieces.first[k + 1])
                        row.append(n)
                        rows.append((int(pieces.anchors[k]), start, b" ".join(pieces.words[start : end + window - 1])))
            cells = list(zip(*rows, strict=True)) or [(), (), ()]
            columns = [pa.array(cells[0], pa.int64()), pa.array(cells[1], pa.int64()), pa.array(cells[2], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *columns], names=["id", "anchor", "start", "piece"])

    pieces = texts.mapInArrow(cut, f"id {kind}, anchor long, start long, piece binary")
    earliest = F.min(F.struct("id", "start")).alias("earliest")
    distinct = saved(pieces.groupBy("anchor", "piece").agg(earliest))
    sizes = distinct.groupBy("anchor").agg(F.count("*").alias("pieces"))
    crowded = saved(sizes.where(F.col("pieces") > ANCHOR_PIECES).select("anchor"))
    shards = max(1, distinct.count() // SHARD_PIECES)

    def read_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("anchor", "ascending")])
        anchor, texts = shard.column("anchor").to_numpy(), shard.column("piece").to_pylist()
        ids, starts = shard.column("id").to_pylist(), shard.column("start").to_pylist()
        row, first = [], []
        for same in np.split(np.arange(len(anchor)), np.flatnonzero(np.diff(anchor)) + 1):
            if len(same) == 1 and not may_overlap(words := texts[same[0]].split(), window):
                row += [same[0]] * (len(words) - window + 1)
                first += range(starts[same[0]], starts[same[0]] + len(words) - window + 1)
                continue
            seen = SuffixAutomaton()
            for n in sorted(same.tolist(), key=lambda n: (ids[n] is not None, ids[n], starts[n])):
                seen.start_piece()
                for k, word in enumerate(texts[n].split()):
                    if seen.read(word) < window <= k + 1:
                        row.append(n)
                        first.append(starts[n] + k + 1 - window)
        return pa.table({"id": shard.column("id").take(pa.array(row, pa.int64())), "start": pa.array(first, pa.int64())})

    flat = distinct.select("anchor", "piece", "earliest.id", "earliest.start")
    quiet = flat.join(crowded, "anchor", "left_anti").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    new = quiet.groupBy("shard").applyInArrow(read_shard, f"id {kind}, start long")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for n, (text, start) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                words = text.split()
                rows += [(n, start + k, b" ".join(words[k : k + window])) for k in range(len(words) - window + 1)]
            cells = list(zip(*rows, strict=True)) or [(), (), ()]
            ids = batch.column(1).take(pa.array(cells[0], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(cells[1], pa.int64()), pa.array(cells[2], pa.binary())], names=["id", "start", "piece"])

    single = flat.join(crowded, "anchor", "left_semi").select("piece", "id", "start")
    single = single.mapInArrow(windows, f"id {kind}, start long, piece binary").groupBy("piece").agg(earliest)
    new = new.unionByName(single.select("earliest.id", "earliest.start"))
    new = saved(new.groupBy("id").agg(F.collect_list("start").alias("new")).withColumnRenamed("id", "of"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, first in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                text = text.as_py() or b""
                words, gone = text.split(), None
                if pieces := cut_at_anchors(text, window):
                    again = np.repeat(may_repeat(pieces), np.diff(pieces.first))
                    if first.is_valid:
                        again[first.values.to_numpy()] = False
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    at = np.flatnonzero(again)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                    gone = edges[:-1].cumsum() > 0
                    words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                removed.append(0 if gone is None else int(gone.sum()))
                counts.append(len(words) + removed[-1])
                kept.append(b" ".join(words))
            cells = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *cells], names=["id", "n_words", "n_removed", "kept"])

    joined = texts.join(new, F.col("id").eqNullSafe(F.col("of")), "left").select("id", "text", "new")
    return joined.mapInArrow(keep, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
