"""Repeated passages against a brute-force count of every window."""

import random
import re

from freightlens.llm.substrings import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, width):
    first = {}
    for key, text in rows:
        found = WORD.findall(text or "")
        for i in range(len(found) - width + 1):
            if key is not None:
                window = tuple(found[i:i + width])
                first[window] = min(key, first.get(window, key))
    result = []
    for key, text in rows:
        found = WORD.findall(text or "")
        gone = set()
        for i in range(len(found) - width + 1):
            if key is not None and first[tuple(found[i:i + width])] < key:
                gone.update(range(i, i + width))
        result.append((key, len(found), len(gone), [w for i, w in enumerate(found) if i not in gone]))
    return sorted(result, key=str)


def check(spark, rows, width):
    frame = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    found = [(r.doc_id, r.n_words, r.n_removed, WORD.findall(r.kept_text))
             for r in remove_repeats(frame, width=width).collect()]
    assert sorted(found, key=str) == brute_force([r[:2] for r in rows], width)


def test_odd_rows(spark, words):
    passage, other = words(1, 60), words(2, 70)
    rows = [(5, passage), (3, "a b " + passage + " c"), (9, other), (10, other), (11, other), (1, None), (2, ""),
            (4, " \t\n"), (6, "é x " + passage[:200]), (7, "und " * 120), (8, "und " * 80 + passage),
            (12, words(3, 49)), (13, words(3, 49)), (14, words(4, 50)), (15, words(4, 50)), (None, other),
            (16, other + " " + other), (20, words(5, 30000)), (21, words(6, 10) + " " + words(5, 30000))]
    check(spark, [(*row, "clash") for row in rows], 50)
    check(spark, [], 50)


def test_random_texts(spark):
    source = random.Random(7)
    rows = [(source.randrange(40) * 100 + i, "".join(source.choice("ab") + source.choice(" \n") for _ in range(source.randrange(60))), "")
            for i in range(60)]
    check(spark, rows, 7)


def test_words_made_to_share_a_polynomial_hash(spark):
    """Two different words of 2,048 letters, built by the Thue-Morse rule, which sums of powers can't tell apart."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    common = " ".join(f"w{i}" for i in range(30))
    check(spark, [(1, f"{common} {word} {common}", ""), (2, f"{common} {other} {common}", "")], 50)
