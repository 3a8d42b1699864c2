"""Benchmark search against brute force, on made-up texts."""

import hashlib
import random
import re

import pytest

from sylva.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(seed=1, n=60):
    """Texts over a few words, so that windows often meet; some quote items in other case and punctuation."""
    draw = random.Random(seed)
    prose = lambda k: "".join(draw.choice(["Red", "red", "Größe", "漢字", "b2", "a", "zz"]) + draw.choice([" ", ", ", "-", "\n", "_"]) for _ in range(k))
    items = [(i, prose(draw.choice([3, 9, 10, 11, 14, 30]))) for i in range(12)]
    items += [(20, "Only here"), (21, "!!"), (22, ""), (23, None), (20, "Only here"), (24, items[4][1]), (None, "no name")]
    docs = [(i, prose(draw.randint(0, 60)) + (draw.choice(items)[1] or "").upper() + " " + prose(draw.randint(0, 20))) for i in range(n)]
    docs += [(900, None), (901, ""), (902, "--"), (903, "it stands ONLY, here"), (903, "it stands ONLY, here"), (None, "no name"), (904, "a word " * 3000 + "only here")]
    return docs, items


def brute_force(text, items, window=10):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for name, item in items:
        own = WORD.findall(lower(item))
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
        hit |= {j for i in at for j in range(i, i + size)}
        if at and name is not None:
            found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast_bytes", [dc.BROADCAST_BYTES, 400])
def test_hits_equal_brute_force(spark, broadcast_bytes):
    docs, items = made_up()
    rows = spark.createDataFrame([(i, t, "x", 7) for i, t in docs], "doc_id long, text string, items string, hits int")
    found = dc.find_benchmark_items(rows, spark.createDataFrame(items, "item_id long, text string"), broadcast_bytes=broadcast_bytes)
    assert found.columns == ["doc_id", "text", "n_words", "n_hit", "items", "spans"]
    found = found.collect()
    assert sorted((str(r["doc_id"]), r["text"] or "") for r in found) == sorted((str(i), t or "") for i, t in docs)
    for r in found:
        assert (r["n_words"], r["n_hit"], r["items"]) == brute_force(r["text"], items)
        assert sum(len(WORD.findall(lower(r["text"][s["start"] : s["end"]]))) for s in r["spans"]) == r["n_hit"]


def test_very_long_items_are_searched_whole(spark, monkeypatch):
    monkeypatch.setattr(dc, "PIECE_WORDS", 7)
    docs, items = made_up(3)
    found = dc.find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert all((r["n_words"], r["n_hit"], r["items"]) == brute_force(r["text"], items) for r in found.collect())


def test_windows_with_one_hash_are_told_apart():
    items = [("a", "one two three four"), ("b", "two three five")]
    # With base 1 the order of a window's bytes doesn't matter, so "ab ba" and "ba ab" collide.
    found = dc.collect_windows([*items, ("c", "ab ba"), ("d", "ba ab")], 2, [1, *dc.BASES])
    assert found.base == dc.BASES[0]
    assert {found.text(k) for k in range(len(found.hashes))} >= {b"ab ba ", b"ba ab ", b"two three "}


def test_benchmark_text_is_removed(spark):
    question = "how many boats lie in the old harbour when the tide is low"
    rows = [
        (1, f"Before, all was quiet and nobody asked a thing about it. {question.title()}? Nobody knows, they say, not even the Größe of it."),
        (2, question), (3, "clean text"), (4, None), (5, ""),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, spans int")
    kept = dc.remove_benchmark_items(docs, spark.createDataFrame([(7, question)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {
        1: "Before, all was quiet and nobody asked a thing about it. ? Nobody knows, they say, not even the Größe of it.",
        3: "clean text", 4: None, 5: "",
    }


def test_registered_columns(spark, scratch):
    docs, items = made_up(5)
    docs = {i: t for i, t in docs if i is not None}
    spark.createDataFrame(list(docs.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for r in dc.documents_with_benchmark_items(spark, scratch).collect():
        n_words, n_hit, found = brute_force(docs.pop(r["doc_id"]), items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(r)[1:] == (n_words, n_hit, len(found), digest, n_hit > 0)
    assert not docs


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert dc.find_benchmark_items(docs, items).count() == 0
    one = dc.find_benchmark_items(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), items).first()
    assert (one["n_words"], one["n_hit"], one["items"]) == (2, 0, [])
