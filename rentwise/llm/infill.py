"""Rearrange texts so that a language model learns to fill in their middle.

A text is held as independent zstandard frames, each with the line feeds and code points up to its
end. A cut between two lines decompresses only the frame that holds it. All other frames
move to their new place as they are, since frames in a row are again one zstandard stream.
"""

from __future__ import annotations

import hashlib
import io
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Code points in a frame.
FRAME_CHARS = 1 << 16
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class Marks(NamedTuple):
    """What stands before each part of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Frame(NamedTuple):
    data: bytes
    lines: int
    chars: int


class Place(NamedTuple):
    """A place in a text: code points ``offset`` of frame number ``frame``."""

    frame: int
    offset: int


class FramedText:
    """A text of compressed frames, which can be cut without decompressing all of it."""

    def __init__(self, frames: list[Frame]):
        import zstandard

        self.frames = frames
        self.pack, self.unpack = zstandard.ZstdCompressor().compress, zstandard.ZstdDecompressor().decompress

    @classmethod
    def of(cls, text: str, frame_chars: int = FRAME_CHARS) -> FramedText:
        framed = cls([])
        lines = chars = 0
        for start in range(0, len(text), frame_chars):
            part = text[start : start + frame_chars]
            lines, chars = lines + part.count("\n"), chars + len(part)
            framed.frames.append(Frame(framed.pack(part.encode()), lines, chars))
        return framed

    def after_line(self, n: int) -> Place:
        """The place after the first ``n`` lines, or the end of the text if it has fewer line feeds."""
        k = bisect_left(self.frames, n, key=lambda f: f.lines) if n else 0
        if not n or k == len(self.frames):
            return Place(k, 0)
        text = self.unpack(self.frames[k].data).decode()
        rest = text.split("\n", n - (self.frames[k - 1].lines if k else 0))[-1]
        return Place(k, len(text) - len(rest))

    def chars_before(self, place: Place) -> int:
        return (self.frames[place.frame - 1].chars if place.frame else 0) + place.offset

    def between(self, start: Place, end: Place) -> bytes:
        """The text from ``start`` to ``end`` as frames; only those cut by one of them are packed anew."""
        out = []
        for k in range(start.frame, min(end.frame + 1, len(self.frames))):
            low, high = start.offset if k == start.frame else 0, end.offset if k == end.frame else None
            if low or high is not None:
                part = self.unpack(self.frames[k].data).decode()[low:high]
                out.append(self.pack(part.encode()) if part else b"")
            else:
                out.append(self.frames[k].data)
        return b"".join(out)


def read_frames(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """The text in ``data``, one part after another."""
    import zstandard

    reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True)
    while part := reader.read(size):
        yield part


def restore_text(output: bytes, form: str, marks: Marks = Marks()) -> bytes:
    """The text, in UTF-8, from which ``output`` was made."""
    text = b"".join(read_frames(output))
    if form == PLAIN:
        return text
    second = marks.suffix if form == PREFIX_FIRST else marks.prefix
    outer, middle = text.split(marks.middle.encode())
    first, last = outer.split(second.encode())
    first = first[len(marks.prefix if form == PREFIX_FIRST else marks.suffix) :]
    return first + middle + last if form == PREFIX_FIRST else last + middle + first


def frame_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", marks: Marks = Marks()) -> DataFrame:
    """Each text as compressed frames: the id, ``n`` (lines), ``is_marked`` (it holds one of the marks) and ``frames``.

    A line ends with its line feed; the last one may lack it. NULL and empty texts have no line and no frame.
    The table can be stored, and texts can be drawn from it again and again.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                frames = FramedText.of(text).frames
                n = frames[-1].lines + (not text.endswith("\n")) if frames else 0
                rows.append((n, any(m in text for m in marks), [f._asdict() for f in frames]))
            cells = zip(*rows, strict=True) if rows else ([], [], [])
            columns = [pa.array(c, t) for c, t in zip(cells, (pa.int64(), pa.bool_(), FRAMES), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n", "is_marked", "frames"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, n long, is_marked boolean, frames array<struct<data: binary, lines: long, chars: long>>"
    return texts.mapInArrow(frame, schema).withColumnRenamed("id", id_col)


FRAMES = pa.list_(pa.struct([("data", pa.binary()), ("lines", pa.int64()), ("chars", pa.int64())]))


def infill_texts(
    framed: DataFrame, seed: int, infill_percent: int = 100, suffix_first_percent: int = 50, id_col: str = "doc_id", marks: Marks = Marks()
) -> DataFrame:
    """Cut each text of ``frame_texts`` between lines into prefix, middle and suffix, and put the middle last.

    The SHA-256 of ``seed`` and id draws both cuts, whether a text is rearranged at all, and whether its suffix comes
    first, so reruns agree and repeated rows are cut alike. Empty texts and those that hold a mark stay plain.
    Returns the id, ``n``, ``form``, ``prefix_chars`` and ``middle_chars`` (code points, NULL if plain), ``output``
    (a zstandard stream), ``output_sha256``, and ``restored_sha256`` of the text rebuilt from output and form.
    """
    kind = framed.select(id_col).schema[0].dataType.simpleString()

    def infill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark_frames = {m: FramedText.of(m).frames[0].data for m in marks}
        for batch in batches:
            rows = []
            for name, n, is_marked, frames in zip(*(batch.column(k) for k in range(1, 5)), strict=True):
                text, n = FramedText([Frame(**f) for f in frames.as_py()]), n.as_py()
                drawn = hashlib.sha256(f"{seed}:{name.as_py()}".encode()).hexdigest()
                cut_1, cut_2, share, order = (int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
                begin, end = Place(0, 0), Place(len(text.frames), 0)
                if not n or is_marked.as_py() or share % 100 >= infill_percent:
                    form, chars, output = PLAIN, (None, None), text.between(begin, end)
                else:
                    first, last = (text.after_line(c) for c in sorted((cut_1 % (n + 1), cut_2 % (n + 1))))
                    chars = text.chars_before(first), text.chars_before(last) - text.chars_before(first)
                    parts = [mark_frames[marks.prefix] + text.between(begin, first), mark_frames[marks.suffix] + text.between(last, end)]
                    form = SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST
                    output = b"".join(parts[:: -1 if form == SUFFIX_FIRST else 1]) + mark_frames[marks.middle] + text.between(first, last)
                digest = hashlib.sha256()
                for part in read_frames(output):
                    digest.update(part)
                rows.append((n, form, *chars, output, digest.hexdigest(), hashlib.sha256(restore_text(output, form, marks)).hexdigest()))
            cells = zip(*rows, strict=True) if rows else [[]] * len(INFILLED)
            columns = [pa.array(c, t) for c, t in zip(cells, INFILLED.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", *INFILLED])

    schema = f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string, restored_sha256 string"
    rows = framed.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("name"), "n", "is_marked", "frames")
    return rows.mapInArrow(infill, schema).withColumnRenamed("id", id_col)


INFILLED = {
    "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
    "output": pa.binary(), "output_sha256": pa.string(), "restored_sha256": pa.string(),
}
