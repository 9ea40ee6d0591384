"""Corpus operators on small texts, against plain versions of what they compute.

All texts, credentials among them, are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import language_stage
from rentwise.llm import passages, shards, simhash
from rentwise.llm.language import held_out, identify_language, train_language_model
from rentwise.llm.lines import drop_boilerplate
from rentwise.llm.mixing import draw_mix, mix_sources, repeating_weights
from rentwise.llm.packing import Limits, SequencePacker, pack_documents
from rentwise.llm.passages import SuffixAutomaton, drop_repeated_passages
from rentwise.llm.secrets import find_secrets
from rentwise.llm.shards import assign_shards, write_shards
from rentwise.llm.simhash import keep_one_per_group, simhash_groups

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, score int"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    long = words(rng, 3000)
    shared = words(rng, 60)
    near = long.replace(long.split()[7], "changed", 1)
    plain = [words(rng, rng.randint(1, 120)) for _ in range(20)]
    mixed = [f"{words(rng, 15)}\n{shared}\t {words(rng, 30)}" for _ in range(12)]
    odd = [None, "", " \n ", "one", "one", "A b C", "a B c", "la " * 70, " x y", "é\x1c" + shared]
    return [long, near, long, *plain, *mixed, *odd, mixed[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, None, ["a", "b", None][n % 3], "taken", n) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def fingerprint(text: str | None) -> int:
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
    found = [bytes(c + 32 if 65 <= c <= 90 else c for c in w) for w in found]
    runs = [b" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, texts, monkeypatch):
    marks = [fingerprint(t) for t in texts]
    lowest = list(range(len(marks)))
    for _ in marks:
        for i, a in enumerate(marks):
            lowest[i] = min(lowest[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4)
    for tile_rows in (simhash.TILE_ROWS, 3):
        monkeypatch.setattr(simhash.fingerprint_links, "__defaults__", (4, tile_rows))
        found = {r.doc_id: r for r in simhash_groups(docs).collect()}
        assert [int(found[n].fingerprint, 16) for n in range(len(marks))] == marks
        assert [found[n].component_id for n in range(len(marks))] == lowest


def test_close_pairs_match_plain_comparison():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 2**63, 700, dtype=np.int64).view(np.uint64)
    b = np.concatenate([a[:300] ^ np.uint64(0b1011), a[300:500] ^ np.uint64(0b11111)])
    expected = {(i, j) for i, x in enumerate(a.tolist()) for j, y in enumerate(b.tolist()) if (x ^ y).bit_count() <= 4}
    assert {(i, j) for x, y in simhash.close_pairs(a, b, 4, side=64) for i, j in zip(x.tolist(), y.tolist(), strict=True)} == expected


@pytest.mark.parametrize(("key_bits", "keys"), [(0, 5), (12, 5), (13, 15), (20, 15), (27, 35)])
def test_close_fingerprints_share_a_key(spark, key_bits, keys):
    rng = random.Random(6)
    pairs = []
    for _ in range(400):
        a = rng.getrandbits(64)
        pairs.append((a - 2**63, (a ^ sum(1 << b for b in rng.sample(range(64), 4))) - 2**63))
    sides = [F.array(*simhash.shared_keys(F.col(c), 4, key_bits)).alias(c) for c in "ab"]
    for r in spark.createDataFrame(pairs, "a long, b long").select(*sides).collect():
        assert len(r.a) == keys and any(x == y for x, y in zip(r.a, r.b, strict=True)) and max(r.a) < 2**key_bits


def test_one_document_of_each_group_stays(spark, docs, nothing):
    kept = keep_one_per_group(docs)
    groups = simhash_groups(docs).where("doc_id = component_id")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in groups.collect())
    twice = spark.createDataFrame([(None, "x y", None, None, None, 1)] * 2 + [(None, "other words here now", None, None, None, 1)], SCHEMA)
    assert sorted(r.text for r in keep_one_per_group(twice).collect()) == ["other words here now", "x y"]
    assert keep_one_per_group(nothing).count() == 0


def test_automaton_finds_longest_earlier_run():
    rng = random.Random(3)
    for _ in range(300):
        automaton, before = SuffixAutomaton(), []
        for _ in range(3):
            automaton.start_piece()
            piece = []
            for word in rng.choices("ab" if rng.random() < 0.5 else "abc", k=rng.randint(1, 8)):
                runs = {tuple(p[i:j]) for p in [*before, piece] for i in range(len(p)) for j in range(i + 1, len(p) + 1)}
                piece = [*piece, word]
                assert automaton.read(word) == max((k for k in range(1, len(piece) + 1) if tuple(piece[-k:]) in runs), default=0)
            before.append(piece)


def test_repeated_passages_match_plain_scan(docs, texts, nothing, monkeypatch):
    seen, expected = set(), {}
    for n, text in enumerate(texts):
        found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        gone = set()
        for i in range(len(found) - 19):
            run = tuple(found[i : i + 20])
            gone |= set(range(i, i + 20)) if run in seen else set()
            seen.add(run)
        expected[n] = (len(found), len(gone), b" ".join(w for i, w in enumerate(found) if i not in gone).decode())
    for crowded in (passages.ANCHOR_PIECES, 1):
        monkeypatch.setattr(passages, "ANCHOR_PIECES", crowded)
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(docs).collect()}
        assert found == expected
    assert drop_repeated_passages(nothing).count() == 0


def test_lines_on_many_pages_of_a_site_go(spark, nothing):
    rows = [(n, f"Menu\nline {n}\n\nMenu", None, "site", None, 0) for n in range(20)]
    rows += [(20, "Menu\nrare", None, "other", None, 0), (21, None, None, "site", None, 0), (22, "Menu", None, None, None, 0), (23, "Menu", None, "site", None, 0)]
    found = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[n] for n in (3, 20, 21, 22, 23)] == ["line 3\n", "Menu\nrare", None, "Menu", ""]
    assert drop_boilerplate(nothing).count() == 0


def test_small_sites_have_boilerplate_too(spark):
    pages = {"three": ["Menu\na", "Menu\nb", "Menu\nc"], "twenty": ["Twice\n1", "Twice\n2", *map(str, range(3, 21))], "one": ["Menu"]}
    rows = [(n, t, None, site, None, 0) for n, (site, t) in enumerate((site, t) for site, texts in pages.items() for t in texts)]
    found = [r.text for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()]
    assert found == ["a", "b", "c", *pages["twenty"], "Menu"]


def test_copies_of_a_page_are_not_boilerplate(spark):
    rows = [(n, f"Menu\nline {n}", None, "site", None, 0) for n in range(20)] + [(20 + n, "A text\nheld often", None, "site", None, 0) for n in range(30)]
    found = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {n: f"line {n}" for n in range(20)} | {20 + n: "A text\nheld often" for n in range(30)}


def test_share_of_a_line_is_that_of_all_pages(spark):
    pages = ["A text\nheld often"] * 60 + [f"Rare\nline {n}" for n in range(6)] + [f"Menu\npage {n}" for n in range(34)]
    rows = [(n, t, None, "site", None, 0) for n, t in enumerate(pages)]
    found = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {n: t.removeprefix("Menu\n") for n, t in enumerate(pages)}


def test_shards_fit_and_hold_every_document(spark, docs, texts, nothing, tmp_path):
    size = lambda t: len((t or "").encode())
    found = assign_shards(docs, 4000).collect()
    totals = Counter()
    for r in found:
        assert r.size == size(texts[r.doc_id])
        assert format(r.key, "063b").startswith(r.shard)
        totals[r.shard] += r.size
    assert len(found) == len(texts)
    assert all(totals[r.shard] == r.shard_size and (r.shard_size <= 4000 or r.shard_rows == 1) for r in found)
    names = sorted(totals)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    write_shards(docs, str(tmp_path / "shards"), 4000)
    back = spark.read.parquet(str(tmp_path / "shards")).drop("shard")
    assert back.select(docs.columns).exceptAll(docs).count() == 0 and back.count() == len(texts)
    assert assign_shards(nothing, 10).count() == 0


def test_shards_are_found_from_few_parts(spark, monkeypatch):
    monkeypatch.setattr(shards, "FREE_PARTS", 0)
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('x', 10) AS text")
    keyed = docs.select(shards.hash_key("doc_id", "text").alias("key"), F.lit(10).alias("size"))
    few = shards.shard_directory(keyed, 1000)
    monkeypatch.setattr(shards, "FREE_PARTS", 2**20)
    assert sorted(few) == sorted(shards.shard_directory(keyed, 1000)) and sum(b.rows for b in few) == 20_000
    assert all(b.size <= 1000 for b in few)


def test_mix_comes_near_its_targets(spark, nothing):
    rng = random.Random(4)
    rows = [(n, words(rng, rng.randint(0, 40)), None, rng.choice(["a", "a", "a", "b", "c", None]), None, 0) for n in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, None, "a", None, 0)], SCHEMA)
    mixed = mix_sources(docs, repeating_weights(docs, [3, 1, 2]))
    found = mixed.collect()
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        targets[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert len(found) == 601 and sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - targets[s]) <= 21 for s in sizes)
    open_shares = {s: targets[s] / w for s, w in zip(["a", "b", "c", None], [3, 1, 2, 3], strict=True) if targets[s] < 2 * sizes[s] - 1}
    assert max(open_shares.values()) == pytest.approx(min(open_shares.values()))
    assert sorted(map(str, mixed.collect())) == sorted(map(str, found))
    drawn = draw_mix(docs, mixed)
    assert drawn.columns == docs.columns and drawn.count() == sum(r.copies for r in found)
    assert all(len(r.finish_times) == r.copies for r in found) and max(t for r in found for t in r.finish_times) < 1.1 * max(open_shares.values())
    times = {r.doc_id: r.finish_times for r in found}
    order = [(n, times[n]) for n in (r.doc_id for r in drawn.collect())]
    seen = Counter()
    served = [t[(seen.update([n]), seen[n] - 1)[1]] for n, t in order]
    assert served == sorted(served)
    assert mix_sources(nothing, repeating_weights(nothing, [1])).count() == 0


def test_packer_respects_all_limits():
    rng, limits = random.Random(6), Limits(100, 4, 60)
    packer, sizes, pieces = SequencePacker(limits, window=16), {}, []
    for n in range(400):
        tokens = rng.choice([0, 1, 3, 30, 99, 100, 101, 450])
        sizes[n] = (tokens, rng.randint(0, tokens))
        pieces += packer.add(n, *sizes[n])
    pieces += packer.finish()
    ends, used = Counter(), defaultdict(lambda: [0, 0, 0])
    for p in pieces:
        assert p.start == ends[p.example] and p.offset == used[p.sequence][0]
        ends[p.example] = p.end
        tokens, loss = sizes[p.example]
        used[p.sequence][0] += p.end - p.start
        used[p.sequence][1] += 1
        used[p.sequence][2] += max(0, p.end - max(p.start, tokens - loss))
    assert ends == Counter({n: t for n, (t, _) in sizes.items() if t})
    assert all(u <= limit for row in used.values() for u, limit in zip(row, limits, strict=True))


@pytest.mark.parametrize(("tokens", "segments"), [(3, 512), (10, 205)])
def test_short_examples_fill_sequences_to_a_limit(tokens, segments):
    packer, used = SequencePacker(), defaultdict(lambda: [0, 0])
    pieces = [p for n in range(5000) for p in packer.add(n, tokens)]
    closed = packer.sequence
    for p in pieces + packer.finish():
        used[p.sequence][0] += p.end - p.start
        used[p.sequence][1] += 1
    assert sum(t for t, _ in used.values()) == 5000 * tokens and closed > 5
    assert all(used[n][0] == 2048 or used[n][1] == 512 for n in range(closed))
    assert max(n for _, n in used.values()) in (segments, segments + 1)


def test_short_texts_of_one_partition_share_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text")).coalesce(1)
    sizes = pack_documents(docs, path, 1).groupBy("sequence_id").agg(F.count("*").alias("n")).orderBy("sequence_id").collect()
    assert [r.n for r in sizes[:5]] == [512] * 5 and sum(r.n for r in sizes) >= 3000


def test_prompts_bear_no_loss(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    made_up = [(n, "a b c d e f g h", "x y z") for n in range(200)]  # instructions made up for this test
    docs = spark.createDataFrame([*made_up, (200, None, "x y z")], "doc_id long, prompt string, text string").coalesce(1)
    used, ends = defaultdict(lambda: [0, 0]), Counter()
    for r in pack_documents(docs, path, 1, Limits(64, 32, 16), prompt_col="prompt").collect():
        assert r.doc_tokens == (12 if r.doc_id < 200 else 4)
        ends[r.doc_id] += r.length
        used[r.sequence_id][0] += r.length
        used[r.sequence_id][1] += max(0, r.start + r.length - max(r.start, r.doc_tokens - 4))
    assert ends == Counter({n: 12 if n < 200 else 4 for n in range(201)})
    assert all(tokens <= 64 and loss <= 16 for tokens, loss in used.values()) and max(t for t, _ in used.values()) >= 48


def test_packed_ids_are_those_of_the_tokenizer(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found, room = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, 1).collect():
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        found[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        room[r.sequence_id].append((r.offset, r.length))
    for n, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        assert b"".join(p[1] for p in sorted(found[n])) == ids and {4 * p[2] for p in found[n]} == {len(ids)}
    for parts in room.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)]).tolist()
        assert [o for o, _ in sorted(parts)] == ends[:-1] and (ends[-1] == 2048 or ends[-1].bit_count() == 1)
    assert pack_documents(nothing, path, 1).count() == 0


def test_secrets_by_format_and_by_novelty(spark, nothing):
    made_up = "q7Zx93LmPv2TrW8sKd04"
    rows = ["", None, f"é password = 'abcdef' AKIA{'A1' * 8} {'0a' * 12} AKIA12", "token: secret = hidden12", f"the key is {made_up} here", "the key is configuration_settings_2 here", f"plain {made_up}"]
    docs = spark.createDataFrame([(n, t, None, None, None, 0) for n, t in enumerate(rows)], SCHEMA)
    found = {r.doc_id: [(s.kind, rows[r.doc_id][s.start : s.end]) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found == {
        0: [], 1: [], 2: [("assign", "password = 'abcdef"), ("access", "AKIA" + "A1" * 8), ("hex", "0a" * 12)],
        3: [("assign", "token: secret")], 4: [("novel", made_up)], 5: [], 6: [],
    }
    assert find_secrets(nothing).count() == 0


def test_novel_keys_are_found_twice_without_digits_and_at_full_reach(spark):
    key, letters = "q7Zx93LmPv2TrW8sKd04", "qZxLmPvTrWsKdBnH"  # made up for this test
    rows = {
        f"the key is {key} and once more the key is {key}": [key, key],
        f"token={key}\nbearer {key}": [key] * 2,
        f"the key is {letters} here": [letters],
        "the key is internationalization here": [],
        "the key of a ConcurrentHashMap or DocumentFragmentSerializer": [],
        "see author/publications/2021/quarterly and auth/publications/2021/quarterly": [],
        f"a monkey {key} and keyboard {key}": [],
        f"apiKey: {key}== x": [key + "=="],
        "the key" + " of" * 15 + " : " + key: [key],
        "the key" + " of" * 16 + " : " + key: [],
    }
    docs = spark.createDataFrame([(n, t, None, None, None, 0) for n, t in enumerate(rows)], SCHEMA)
    found = {r.doc_id: r.secrets for r in find_secrets(docs).collect()}
    for n, (text, expected) in enumerate(rows.items()):
        assert [text[s.start : s.end][-len(e) :] for s, e in zip(found[n], expected, strict=True)] == expected


def test_languages_of_held_out_documents(spark, nothing):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = train_language_model(docs.where(~held_out()))
    found = identify_language(docs.where(held_out()), model)
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 and rows > 100
    odd = spark.createDataFrame([(1, None, None, None, None, 7), (2, "12 !", None, None, None, 7), (3, "the words of the text", None, None, None, 7)], SCHEMA)
    assert [(r.lang_pred, r.score == 0) for r in identify_language(odd, model).orderBy("doc_id").collect()] == [("und", True), ("und", True), ("en", False)]
    assert {r.lang_pred for r in identify_language(odd, train_language_model(nothing)).collect()} == {"und"}


def test_texts_stay_when_no_document_has_a_language_label(spark):
    rows = [(1, "words of a text", None, "a", None, 0), (2, "12 !", None, "a", None, 0), (3, None, None, "a", None, 0), (4, "\u8a9e 1", None, "b", None, 0)]
    kept = language_stage(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r.doc_id, r.text, r.lang) for r in kept.collect()) == [(1, "words of a text", None), (4, "\u8a9e 1", None)]


def test_sure_predictions_replace_wrong_labels(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    french = docs.where("lang = 'fr' AND length(text) > 500").orderBy("doc_id").first().text
    odd = spark.createDataFrame([(-1, french, "en"), (-2, french, None), (-3, "x", "fr")], docs.schema)
    found = {r.doc_id: r.lang for r in language_stage(spark, docs.unionByName(odd), "").where("doc_id < 0").collect()}
    assert found == {-1: "fr", -2: "fr", -3: "fr"}
