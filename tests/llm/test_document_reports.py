"""The jobs that audit filters, rank documents and find benchmark passages, against plain Python versions.

All texts are made up for these tests, among them broken, empty and very long ones.
"""

import math
import random
import re
from hashlib import sha256
from itertools import permutations

import pytest

from freightlens.llm import contamination, filters, queries, ranking

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda x: x[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus():
    """Documents ``(doc_id, text, lang)``, labels and benchmark items with repeats, nulls and odd characters."""
    source = random.Random(11)
    vocabulary = ["".join(source.choice("abcdeéß漢😀XY") for _ in range(source.randrange(1, 12))) for _ in range(160)]

    def prose(count):
        return "".join(source.choice(vocabulary) + source.choice([" ", " ", ", ", "\n", "\x00 ", " - "]) for _ in range(count))

    items = [(i, prose(source.randrange(3, 40))) for i in range(30)] + [(30, None), (31, ""), (32, "..."), (7, prose(15)), (33, "Solo")]
    documents = []
    for i in range(260):
        text = prose(source.randrange(0, 260))
        if i % 5 == 0:
            item = source.choice(items)[1] or ""
            text += item.upper().replace(" ", " \t*") if i % 10 else item[5:] + " " + item
        documents.append((i * 3, text, source.choice(["en", "de", None])))
    documents += [(i * 3 + 1, documents[i % 7][1], "fr") for i in range(90)]
    documents += [(5000, None, "en"), (5003, "", None), (5006, None, "de"), (5009, " \n\t", "en"), (5012, "A" * 70_000, "en"),
                  (5015, "#", "en"), (5018, prose(30_000), "de"), (5021, "solo", "it")]
    labels = [(row[0], source.randrange(2), source.choice([0, 0, 1, None])) for row in documents[::2]]
    return documents, labels, items


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents, labels, items = corpus
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    write([(*row, "x") for row in documents], "doc_id long, text string, lang string, part string", "documents")
    write(labels, "doc_id long, quality int, toxic int", "labels")
    write(items, "item_id long, text string", "benchmark")
    return path


def test_filter_interactions(spark, corpus, folder):
    documents, labels, _ = corpus
    good, toxic = {r[0] for r in labels if r[1] == 1}, {r[0] for r in labels if r[2] == 1}
    first = {}
    for key, text, _ in documents:
        first[text or ""] = min(key, first.get(text or "", key))
    failed = {}
    for key, text, _ in documents:
        text = text or ""
        words = WORD.findall(text)
        failed[key] = {name for name, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < key}.items() if fails}
    parts = {}
    for key, _, lang in documents:
        parts.setdefault(lang or "", []).append(key)
    expected, removals = {}, {}
    for part, keys in parts.items():
        for order in permutations("ABCDE"):
            left = keys
            for step, name in enumerate(order, 1):
                here = [k for k in left if name in failed[k]]
                left = [k for k in left if name not in failed[k]]
                expected[part, "".join(order), step] = (
                    len(left), len(here), sum(name in failed[k] for k in keys) - len(here), sum(failed[k] == {name} for k in keys),
                    len(good & set(here)), len(toxic & set(here)))
                removals[part, name] = removals.get((part, name), 0) + len(here)
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in queries.filter_interactions(spark, folder).collect()}
    assert found == {key: (*row, removals[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}


def test_words_of_one_hash_are_told_apart(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(filters, "span_hashes", lambda data, starts, lengths: np.zeros(len(starts), dtype=np.uint64))
    found = filters.measure_texts(pa.array(["a b a longer-than-8-bytes longer-than-8-bytez b", None, "b"]))
    assert found["distinct_words"].tolist() == [4, 0, 1]


def best_documents(documents, items, top):
    terms = {key: TERM.findall(lower(text)) for key, text, *_ in documents}
    n, length = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    holding = {}
    for found in terms.values():
        for term in set(found):
            holding[term] = holding.get(term, 0) + 1
    asked = {}
    for key, text in items:
        asked.setdefault(key, set()).update(TERM.findall(lower(text)))
    result = []
    for item, wanted in asked.items():
        scores = []
        for key, found in terms.items():
            slope = 10 + 90 * len(found) * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(t, 0) + 1)))
                        * (10**9 * found.count(t) // (1000 * found.count(t) + 8 * slope)) for t in wanted & set(found))
            if score > 0:
                scores.append((-score, key))
        result += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(result)


def test_documents_for_questions(spark, corpus, folder):
    documents, _, items = corpus
    assert sorted(map(tuple, queries.documents_for_questions(spark, folder).collect())) == best_documents(documents, items, 10)


def test_questions_in_groups_and_blocks(spark, corpus, folder, monkeypatch):
    documents, _, items = corpus
    frame = spark.createDataFrame(documents, "doc_id long, text string, lang string").coalesce(1)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = ranking.rank_documents(frame, asked, top=3, size=3000)
    assert sorted(map(tuple, found.collect())) == best_documents(documents, items, 3)
    assert ranking.rank_documents(frame, asked.limit(0)).count() == 0
    assert ranking.rank_documents(frame.limit(0), asked).count() == 0


def test_most_documents_are_excluded_without_scoring(corpus):
    import numpy as np
    import pyarrow as pa

    source = random.Random(5)
    texts = [" ".join(str(source.randrange(3000)) for _ in range(80)) for _ in range(ranking.BLOCK_DOCUMENTS)]
    questions = ranking.Questions.of([(i, texts[i * 40]) for i in range(20)])
    questions.weights = np.full(len(questions.hashes), 5000)
    best = ranking.BestDocuments(questions, len(texts), 80 * len(texts), 1)
    best.add(np.arange(len(texts)), pa.array(texts))
    assert [keys[0] for keys in best.keys] == [i * 40 for i in range(20)]
    assert best.scored < 0.05 * 20 * len(texts)


def contaminated(documents, items, width=10):
    windows = {}
    for item, text in items:
        terms = TERM.findall(lower(text))
        for i in range(max(len(terms) - width, 0) + 1 if terms else 0):
            windows.setdefault(tuple(terms[i:i + width]), set()).add(str(item))
    lengths = {len(window) for window in windows}
    for key, text, *_ in documents:
        terms, hit, found = TERM.findall(lower(text)), set(), set()
        for i in range(len(terms)):
            for n in lengths:
                held = windows.get(tuple(terms[i:i + n])) if i + n <= len(terms) else None
                if held:
                    hit.update(range(i, i + n))
                    found |= held
        yield key, len(terms), len(hit), sorted(found), hit


def test_contaminated_documents(spark, corpus, folder):
    documents, _, items = corpus
    found = {r.doc_id: r for r in queries.contaminated_documents(spark, folder).collect()}
    texts = {row[0]: row[1] for row in documents}
    assert len(found) == len(documents)
    assert sum(r.contaminated for r in found.values()) > 20
    for key, n, n_hit, ids, hit in contaminated(documents, items):
        row = found[key]
        assert tuple(row)[1:6] == (n, n_hit, len(ids), sha256(",".join(ids).encode()).hexdigest(), n_hit > 0)
        terms = TERM.findall(lower(texts[key]))
        assert {i for run in row.runs for i in range(run["first"], run["last"] + 1)} == hit
        for run in row.runs:
            assert TERM.findall(lower(texts[key][run["start"]:run["end"]])) == terms[run["first"]:run["last"] + 1]


def test_benchmark_larger_than_one_automaton(spark, corpus):
    documents, _, items = corpus
    frame = spark.createDataFrame(documents, "doc_id long, text string, contamination string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_contamination(frame, asked, width=4, size=12_000).select("doc_id", "contamination.*").collect()
    expected = {key: (n, n_hit, ids) for key, n, n_hit, ids, _ in contaminated(documents, items, 4)}
    assert {r.doc_id: (r.n_terms, r.n_hit, r["items"]) for r in found} == expected
    assert contamination.find_contamination(frame.limit(0), asked).count() == 0
    assert contamination.find_contamination(frame, asked.limit(0)).where("contamination.n_hit > 0").count() == 0
