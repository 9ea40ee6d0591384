"""Infilled texts, piecewise fingerprints and the conversation trie, against plain versions.

All texts and chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rentwise.llm import infill, piecewise
from rentwise.llm.infill import FramedText, Place, frame_texts, infill_texts, read_frames, restore_text
from rentwise.llm.piecewise import edit_distance, fingerprint, fingerprint_likeness, likeness, text_fingerprint
from rentwise.llm.turn_trie import conversation_trie

ODD_TEXTS = [None, "", "\n", "\n\n", "one", "one\n", "a\nb", "a<P>b\nc\n", "x < P\n<S\nM>\n", "é\n日本\r\n𝄞 end", "same\n", "same\n"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def some_lines(rng: random.Random, n: int) -> str:
    return "".join("".join(rng.choices("abé日 <", k=rng.randint(0, 9))) + "\n" for _ in range(n))


def test_frames_cut_like_the_plain_text():
    rng = random.Random(3)
    for text in [some_lines(rng, 30), some_lines(rng, 20) + "no feed", "x" * 50, "\n" * 9]:
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        framed = FramedText.of(text, frame_chars=7)
        for a in range(len(lines) + 1):
            place = framed.after_line(a)
            head = framed.between(Place(0, 0), place)
            assert b"".join(read_frames(head)).decode() == "".join(lines[:a])
            assert framed.chars_before(place) == len("".join(lines[:a]))
            for b in range(a, len(lines) + 1):
                assert b"".join(read_frames(framed.between(place, framed.after_line(b)))).decode() == "".join(lines[a:b])


@pytest.mark.parametrize(("percent", "suffix_first"), [(100, 50), (40, 0), (0, 50)])
def test_infilled_texts_can_be_rebuilt(spark, percent, suffix_first):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, some_lines(rng, 4000), *[some_lines(rng, rng.randint(1, 12)) for _ in range(40)]]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)
    found = {r.doc_id: r for r in infill_texts(frame_texts(docs), 7, percent, suffix_first).collect()}
    assert sorted(found) == list(range(len(texts)))
    for k, given in enumerate(texts):
        row, text = found[k], given or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        drawn = [int(sha256(f"7:{k}")[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(d % (len(lines) + 1) for d in drawn[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        form, chars, output = "psm", (len(prefix), len(middle)), f"<P>{prefix}<S>{suffix}<M>{middle}"
        if drawn[3] % 100 < suffix_first:
            form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
        if not text or re.search("<[PSM]>", text) or drawn[2] % 100 >= percent:
            form, chars, output = "plain", (None, None), text
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (len(lines), form, *chars)
        assert b"".join(read_frames(row.output)).decode() == output
        assert restore_text(row.output, row.form).decode() == text
        assert (row.output_sha256, row.restored_sha256) == (sha256(output), sha256(text))


def test_nothing_to_infill(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert infill_texts(frame_texts(docs), 7).collect() == []
    assert infill.Marks().prefix == "<P>"


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(above[j - 1] if x == y else 1 + min(above[j], row[-1]))
    return row[-1]


def test_edit_distance_matches_the_plain_table():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ("".join(rng.choices("abcd", k=rng.randint(0, 12))) for _ in range(2))
        assert edit_distance(a, b) == plain_distance(a, b)


def test_longer_pieces_end_where_shorter_ones_do(monkeypatch):
    rng = random.Random(6)
    codes = piecewise.np.frombuffer(some_lines(rng, 500).encode(), dtype=piecewise.np.uint8)
    ends = piecewise.piece_ends(codes, 3)
    assert set(piecewise.piece_ends(codes, 6)) < set(ends)
    monkeypatch.setattr(piecewise, "STEP", 50)
    assert piecewise.piece_ends(codes, 3).tolist() == ends.tolist()


def test_edited_texts_stay_alike_and_others_do_not():
    rng = random.Random(7)
    texts = [some_lines(rng, rng.randint(20, 900)) for _ in range(60)]
    for text, other in zip(texts, texts[1:], strict=False):
        middle = len(text) // 2
        edited = text[:middle] + "inserted words" + text[middle + 5 :]
        assert likeness(fingerprint(text), fingerprint(edited)) > 0.8
        assert likeness(fingerprint(text), fingerprint(text[:middle] + other[:middle])) > 0.3
        assert likeness(fingerprint(text), fingerprint(other)) < 0.3


def test_fingerprint_columns(spark):
    rows = [(None, ""), ("la " * 5000, "la " * 5000), ("some words here", None), ("x", "y")]
    docs = spark.createDataFrame(rows, "a string, b string").select(text_fingerprint("a").alias("a"), text_fingerprint("b").alias("b"))
    scores = [r[0] for r in docs.select(fingerprint_likeness("a", "b")).collect()]
    assert scores == [1.0, 1.0, 0.0, 0.0]
    assert docs.where("a IS NULL OR b IS NULL").count() == 0


def plain_trie(conversations: list[tuple[int, list]]) -> dict[tuple[int, int], tuple]:
    whole = [(c, tuple((role or "", text or "") for role, text in turns or [])) for c, turns in conversations]
    nodes: dict[tuple, list[int]] = {}
    for c, turns in whole:
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(c)
    found = {}
    for path, members in nodes.items():
        below = [n for n in nodes if n[: len(path)] == path]
        leaves = [n for n in below if not any(o[:-1] == n and o for o in nodes)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c, turns in whole if turns == path)))
        parent = min(nodes[path[:-1]]) if path else None
        children = sum(len(n) == len(path) + 1 for n in below)
        found[min(members), len(path)] = (parent, len(members), children, len(leaves), saved, sha256(ends))
    return found


@pytest.mark.parametrize("ranges", [1, 3, 40])
def test_trie_matches_the_plain_one_however_it_is_cut(spark, ranges):
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["", None, "hi", "why?", "日本"]))
    chats = [[turn() for _ in range(rng.randint(0, 5))] for _ in range(60)]
    chats += [chats[0] + [turn()]] * 70 + [[("user", "hi")]] * 30 + [None, [], [("user", "again")] * 60]
    rows = [(100 - 3 * k, turns, "taken") for k, turns in enumerate(chats)]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, path string").repartition(4)
    settings = {"spark.sql.shuffle.partitions": str(ranges), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = conversation_trie(table).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_trie([r[:2] for r in rows])


def test_trie_of_nothing(spark):
    table = spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")
    assert conversation_trie(table).collect() == []
