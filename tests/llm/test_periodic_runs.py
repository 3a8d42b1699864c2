"""Periodic runs against brute force, on made-up word sequences."""

import random

from sylva.llm import periodic_runs as pr


def brute_force(words, min_words):
    """All maximal stretches by trying every period at every place."""
    n, found = len(words), set()
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end > i:
                start, length = i, end + q - i
                own = words[start : start + length]
                least = next(p for p in range(1, length + 1) if all(own[k] == own[k + p] for k in range(length - p)))
                if length >= max(min_words, 2 * q) and least == q:
                    found.add((start, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def sequences():
    draw = random.Random(9)
    yield from ([], [b"a"], [b"a"] * 40, [b"a", b"b"] * 30 + [b"a"])
    for _ in range(400):
        letters = [b"x", b"y", b"z", b"w"][: draw.randint(1, 4)]
        words = draw.choices(letters, k=draw.randint(0, 30))
        for _ in range(draw.randint(0, 3)):
            part = draw.choices(letters, k=draw.randint(1, 9))
            words += part * draw.randint(1, 6) + part[: draw.randint(0, len(part))]
        yield words


def test_runs_equal_brute_force():
    for words in sequences():
        for min_words in (1, 5, 12):
            assert [tuple(r) for r in pr.find_runs(words, min_words)] == brute_force(words, min_words)


def test_collapsed_text_keeps_first_periods():
    for words in sequences():
        runs = pr.find_runs(words)
        gone = {i for r in runs for i in range(r.start + r.period, r.start + r.length)}
        assert pr.collapse(words, runs) == [w for i, w in enumerate(words) if i not in gone]


def test_very_long_repetitive_texts():
    assert pr.find_runs([b"la"] * 200_000) == [(0, 200_000, 1)]
    part = [str(i).encode() for i in range(1000)]
    assert pr.find_runs(part * 100) == [(0, 100_000, 1000)]


def test_odd_rows(spark):
    loop = "buy now\x0band save " * 5
    rows = [(1, loop, 0), (2, None, 0), (3, "", 0), (4, " \t\n", 0), (5, "no loop here", 0), (1, loop, 0), (None, loop, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = pr.find_periodic_runs(docs)
    assert found.columns == ["doc_id", "runs", "collapsed"]
    for r in found.collect():
        looped = r["doc_id"] in (1, None)
        assert [tuple(x) for x in r["runs"]] == ([(0, 20, 4)] if looped else [])
        assert r["collapsed"] == ("buy now and save" if looped else "no loop here" if r["doc_id"] == 5 else "")
    assert pr.find_periodic_runs(docs.limit(0)).count() == 0
