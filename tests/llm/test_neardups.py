"""Groups of near copies against the similarity of all pairs of made-up texts."""

import random
from bisect import bisect_left
from collections import Counter

import numpy as np

from freightlens.llm.neardups import aligned, near_duplicates


def edit(text, edits, seed):
    source, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[source.randrange(len(words))] = f"new{source.randrange(10**6)}"
    return " ".join(words)


def common_words(a, b):
    """Length of the longest common subsequence, over the places where the texts match."""
    places = {}
    for i, word in enumerate(b):
        places.setdefault(word, []).insert(0, i)
    tails = []
    for word in a:
        for i in places.get(word, ()):
            at = bisect_left(tails, i)
            tails[at:at + 1] = [i]
    return len(tails)


def expected(rows):
    texts = {key: (text or "").split() for key, text in rows}
    root = {key: key for key in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in texts:
        for b in texts:
            need = 0.8 * max(len(texts[a]), len(texts[b]))
            if (a < b and need and sum((Counter(texts[a]) & Counter(texts[b])).values()) >= need
                    and common_words(texts[a], texts[b]) >= need):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {key: find(key) for key in texts}


def test_alignment_equals_the_longest_common_subsequence():
    source = random.Random(2)
    for _ in range(400):
        a = [source.randrange(6) for _ in range(source.randrange(1, 30))]
        b = [x for x in a if source.random() > 0.1] + [source.randrange(6) for _ in range(source.randrange(5))]
        if source.random() < 0.3:
            source.shuffle(b)
        found = aligned(np.array(a), np.array(b, dtype=np.int64), 0.8)
        assert found == (common_words(a, b) >= 0.8 * max(len(a), len(b)))


def test_groups(spark, words):
    base, other = words(1, 300), words(2, 120)
    rows = [(50 + i, edit(base, i % 12, i)) for i in range(60)] + [(200 + i, other) for i in range(20)]
    rows += [(10, base), (300, edit(other, 1, 9)), (301, None), (302, ""), (303, ""), (304, "one two"), (305, "one  two"), (306, "one three"),
             (307, "a " * 400), (308, "a " * 380), (309, words(7, 20000)), (310, edit(words(7, 20000), 90, 3)),
             (311, " ".join(base.split()[150:] + base.split()[:150]) + " " + words(3, 80))]
    rows += [(400 + i, words(100 + i, 60) + " " + " ".join(base.split()[:40])) for i in range(40)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, class_id string")
    found = near_duplicates(frame).collect()
    assert {r.doc_id: r.class_id for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.class_id) for r in found)


def test_long_lists_are_compared_across_blocks(spark, words):
    """One large group, strangers that share a passage with it, and a chain, in blocks far smaller than their lists."""
    base = words(1, 200)
    rows = [(1000 - i, edit(base, i % 9, i)) for i in range(150)]
    rows += [(2000 + i, base + " " + words(50 + i, 90)) for i in range(40)]
    chain = words(3, 200).split()
    rows += [(3000 + i, " ".join(chain[6 * i:6 * i + 110])) for i in range(15)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (4, 30):
        assert {r.doc_id: r.class_id for r in near_duplicates(frame, block=block).collect()} == expected(rows)


def test_odd_keys(spark, words):
    rows = [(None, words(1, 50)), (None, words(1, 50)), (4, words(1, 50)), (4, words(1, 50)), (9, words(1, 50))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates(frame).collect()), key=str)
    assert found == [(4, 4, True), (4, 4, True), (9, 4, False), (None, None, True), (None, None, True)]
    assert near_duplicates(frame.limit(0)).count() == 0


def test_scattered_changes(spark, words):
    """Texts with one word in twelve changed keep few shingles in common, yet are near copies."""
    rows = [(2 * i + j, edit(words(i, 90 + 7 * i), j * (90 + 7 * i) // 12, i)) for i in range(60) for j in (0, 1)]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[2 * i + 1] == 2 * i for i in range(60)) >= 57
    assert all(key - key % 2 <= group for key, group in found.items())
