"""Find credentials in texts: known formats by pattern, others by how badly they compress.

A random key shares nothing with the code around it nor with common identifiers, so it adds
almost its full length to their compressed size, while names, paths and prose add little.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Order of the kinds in results; the last is found by compression.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that announce a credential, and the run of key characters that may be one.
CONTEXT = re.compile(
    r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?ai:passwords?|passwd|secrets?|tokens?|keys?|auth|bearer|credentials?|private|signature)(?![a-z])"
)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: Names and paths: words in camel case or parted by signs, and short numbers between them. Random keys hardly ever look like this.
NAME = re.compile(r"[_/+-]*(?:[A-Z]?[a-z]{2,14}|[A-Z]{2,8}|[0-9]{1,4})(?:[_/+-]+(?:[A-Z]?[a-z]{1,14}|[A-Z]{1,8}|[0-9]{1,4})|[A-Z][a-z]{2,14})+[_/+-]*")
#: Identifiers and phrases common in code and settings, which no secret is made of.
IDENTIFIERS = (
    "password secret token api_key access_key private_key public_key client_id client_secret authorization bearer "
    "username user_name config settings environment production development localhost database connection string "
    "function return import export default const value values name names index length result response request "
    "header headers content application json https http www com org net example version description license "
    "copyright public static final class void int float double boolean true false null none self this "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 xxxxxxxxxxxxxxxx "
)
#: Plain prose before the surroundings of a string of letters: in a short text words would not compress either.
PROSE = (
    "The settings of this service hold a few values that every page needs, and they are read once when it starts. "
    "Whoever changes one of them should write down why, so that others can follow what was done and when. "
    "Most questions about them have been answered before; look there first, and ask if something is still missing. "
)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every match of the known formats, leftmost first within a kind."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


class Novelty:
    """Marginal compressed size of a string, given text around it and a dictionary of identifiers."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        import zstandard

        words = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=6, dict_data=words, write_content_size=False).compress

    def ratio(self, candidate: str, around: str) -> float:
        """Compressed bytes that ``candidate`` adds to ``around``, per byte of its own."""
        context = around.encode("utf-8", "replace")
        own = candidate.encode()
        return (len(self.compress(context + own)) - len(self.compress(context))) / len(own)


def without_copies(around: str, own: str) -> str:
    """``around`` with blanks in place of all runs of 16 characters that ``own`` holds too."""
    for i in [i for i in range(len(around) - 15) if around[i : i + 16] in own]:
        around = around[:i] + " " * 16 + around[i + 16 :]
    return around


def novel_spans(text: str, taken: list[tuple[int, int, str]], novelty: Novelty, min_ratio: float, reach: int) -> list[tuple[int, int, str]]:
    """Strings near a word that announces a credential, outside ``taken``, which hardly compress.

    Other copies of a string nearby do not count as its surroundings, so a key is found wherever it stands.
    """
    found, announced = [], [word.end() for word in CONTEXT.finditer(text)]
    for m in CANDIDATE.finditer(text) if announced else ():
        before, end, own = bisect_right(announced, m.start()) - 1, m.end(), m.group()
        if before < 0 or m.start() - announced[before] > reach or NAME.fullmatch(own):
            continue
        if any(c.isalpha() for c in own) and not any(a < end and m.start() < b for a, b, _ in taken):
            # 15 characters more on each side, to know copies that the border cuts
            before = without_copies(text[max(0, m.start() - 271) : m.start()], own)[-256:]
            around = before + without_copies(text[end : end + 271], own)[:256]
            if not any(c.isdigit() for c in own):
                around = PROSE + around
            if novelty.ratio(own, around) >= min_ratio:
                found.append((m.start(), end, "novel"))
    return found


def frequent_identifiers(docs: DataFrame, text_col: str = "text", most: int = 4000) -> str:
    """A dictionary for ``find_secrets``: up to ``most`` words that many of all texts hold, the most frequent last, where they cost least."""
    words = F.array_distinct(F.regexp_extract_all(text_col, F.lit("([A-Za-z]{5,24})"), F.lit(1)))
    counted = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("texts")).where("texts > 9")
    return IDENTIFIERS + " ".join(r.word for r in reversed(counted.orderBy(F.desc("texts"), "word").limit(most).collect()))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_ratio: float = 0.7, reach: int = 48, identifiers: str = IDENTIFIERS
) -> DataFrame:
    """Credentials of each text as ``secrets``, an array of kind, start and end, in text order.

    Positions count code points, and the end is exclusive. ``assign``, ``access`` and ``hex`` are
    matches of known formats. ``novel`` adds strings of 16 or more key characters, letters among
    them, that begin at most ``reach`` characters after a word such as "key" or "bearer" and add at least
    ``min_ratio`` of their length to the compressed size of their surroundings, given a dictionary of ``identifiers``. Names
    in camel case and paths are left out. NULL and empty
    texts have none. One row per input row, repeated rows included; nothing is shuffled.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    place = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(identifiers)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = base_spans(text)
                spans = sorted(base + novel_spans(text, base, novelty, min_ratio, reach), key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append([{"kind": k, "start": a, "end": b} for a, b, k in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, place)], names=["id", "secrets"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(scan, f"id {kind}, secrets array<struct<kind:string,start:long,end:long>>")
    return found.withColumnRenamed("id", id_col)
