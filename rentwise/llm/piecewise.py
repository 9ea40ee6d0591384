"""Fingerprints of texts that stay alike when the texts do: context-triggered piecewise hashing.

A hash of the last few bytes decides where a piece ends, so an edit moves only the ends near it.
Each piece becomes one letter of a signature, and two signatures are compared by edit distance.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes that decide whether a piece ends after them.
CONTEXT = 7
#: Most letters of a signature; a fingerprint has at least half as many if its text allows.
LETTERS = 64
SMALLEST_PIECE = 3
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Letters in a row that two signatures must share to count as alike at all.
SHARED_RUN = 3
STEP = 1 << 20


def piece_ends(data: np.ndarray, piece: int) -> np.ndarray:
    """Where pieces of ``piece`` bytes on average end. All ends for twice the length are among them."""
    found = []
    for start in range(0, len(data), STEP):
        part = data[max(0, start - CONTEXT + 1) : start + STEP].astype(np.uint32)
        mixed = np.zeros(len(part), dtype=np.uint32)
        for back in range(min(CONTEXT, len(part))):
            mixed[back:] += part[: len(part) - back] * np.uint32(pow(0x01000193, back + 1, 1 << 32))
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        mixed ^= mixed >> np.uint32(13)
        ends = np.flatnonzero(mixed % np.uint32(piece) == piece - 1) + max(0, start - CONTEXT + 1) + 1
        found.append(ends[ends > start])
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def signature(data: bytes, ends: np.ndarray) -> str:
    """One letter for each piece. More than three equal letters in a row count as three, so that
    repeated text leaves room for the rest, and the last of ``LETTERS`` letters stands for all that follows."""
    letters, starts = "", []
    for start, end in pairwise([0, *ends.tolist(), len(data)]):
        letter = ALPHABET[zlib.crc32(data[start:end]) % 64]
        if start < end and not letters.endswith(3 * letter):
            letters += letter
            starts.append(start)
    if len(letters) <= LETTERS:
        return letters
    return letters[: LETTERS - 1] + ALPHABET[zlib.crc32(data[starts[LETTERS - 1] :]) % 64]


def fingerprint(text: str | None) -> str:
    """The average length of the shortest pieces, then a signature for pieces of that, twice and four times that length."""
    data = (text or "").encode()
    codes, piece = np.frombuffer(data, dtype=np.uint8), SMALLEST_PIECE
    while piece * LETTERS < len(data):
        piece *= 2
    letters = signature(data, piece_ends(codes, piece))
    while len(letters) < LETTERS // 2 and piece > SMALLEST_PIECE:
        piece //= 2
        letters = signature(data, piece_ends(codes, piece))
    longer = (signature(data, piece_ends(codes, times * piece)) for times in (2, 4))
    return ":".join([str(piece), letters, *longer])


def edit_distance(a: str, b: str) -> int:
    """Letters to insert or delete to turn ``a`` into ``b``, for all letters of ``a`` at once as bits of a number."""
    full, places = (1 << len(a)) - 1, {}
    for k, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << k
    row = full
    for letter in b:
        hit = row & places.get(letter, 0)
        row = (row + hit | row - hit) & full
    return row.bit_count() * 2 - len(a) + len(b)


def signature_likeness(a: str, b: str) -> float:
    run = min(SHARED_RUN, len(a), len(b))
    if not run or {a[k : k + run] for k in range(len(a) - run + 1)}.isdisjoint(b[k : k + run] for k in range(len(b) - run + 1)):
        return 0.0
    return 1 - edit_distance(a, b) / (len(a) + len(b))


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1: the better of the signatures with equal piece lengths."""
    if one == other:
        return 1.0
    signatures = []
    for mark in (one, other):
        piece, *letters = mark.split(":")
        signatures.append({int(piece) << k: part for k, part in enumerate(letters)})
    common = signatures[0].keys() & signatures[1].keys()
    return max((signature_likeness(signatures[0][p], signatures[1][p]) for p in common), default=0.0)


def text_fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text column. NULL counts as an empty text, and equal texts have equal fingerprints."""
    return F.pandas_udf(lambda texts: texts.map(fingerprint).astype(object), "string")(text)


def fingerprint_likeness(one: str | Column, other: str | Column) -> Column:
    """How alike the fingerprints in two columns are, from 0 (nothing in common) to 1 (equal); NULL if one is NULL."""

    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")

    return F.pandas_udf(compare, "double")(one, other)
