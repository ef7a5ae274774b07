"""Quality scores on made-up documents: clean prose and shouted, symbol-ridden junk."""

import random

from freightlens.llm.quality import fit_quality, score_quality


def rows(words, count):
    source = random.Random(3)
    for i in range(count):
        text = words(i, 150)
        if i % 4 == 0:
            # Made-up junk: one stretch of the text is shouted.
            cut = source.randrange(0, 600)
            text = text[:cut] + text[cut:cut + 500].upper().replace(" ", "!! ") + text[cut + 500:]
        yield i, text, "clash", 0 if i % 4 == 0 else 1


def test_held_out_documents_and_odd_rows(spark, words):
    made = list(rows(words, 240))
    odd = [(1000, None, "x"), (1001, "", "x"), (None, "a b", "x"), (1002, words(5, 40000), "x"), (1002, "dup", None)]
    documents = spark.createDataFrame([r[:3] for r in made] + odd, "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in made[:160]] + [(5000, 1), (None, 0), (3, None)],
                                   "doc_id long, quality int")
    found = score_quality(documents, fit_quality(documents, labels)).collect()
    assert len(found) == len(made) + len(odd)
    scores = {r.doc_id: r.quality_score for r in found}
    right = sum((scores[r[0]] >= 0.3) == (r[3] == 1) for r in made[160:])
    assert right >= 76
    assert all(0 <= s <= 1 for s in scores.values())


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert score_quality(documents, fit_quality(documents, labels)).first().quality_score == 0.5
    assert score_quality(documents.limit(0), None).count() == 0
