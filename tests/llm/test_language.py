"""Languages told apart on made-up words built from each language's frequent endings."""

import random

import numpy as np
import pyarrow as pa

from freightlens.llm.language import LanguageTree, family_of, fit_languages, identify_languages, ngram_profiles
from freightlens.llm.samples import sample_each, sample_rows

SYLLABLES = {"en": ["th", "ing", "er", "and"], "de": ["sch", "ung", "ein", "ü"],
             "fr": ["eau", "que", "ê", "oi"], "es": ["ción", "ñ", "ado", "os"], "xx": ["zq", "vv", "kx", "jj"]}


def text(language, seed):
    source = random.Random(f"{language}{seed}")
    return " ".join("".join(source.choices(SYLLABLES[language], k=3)) for _ in range(source.randrange(3, 60)))


def test_held_out_documents_and_odd_rows(spark):
    made = [(i * 10 + k, text(name, i), name) for i in range(60) for k, name in enumerate(SYLLABLES)]
    learned = spark.createDataFrame(made[:200] + [(1, None, "en"), (None, "the", None)], "doc_id long, text string, lang string")
    model = fit_languages(learned)
    assert [len(x) for x in model.members.values()] == [2, 2, 1]
    odd = [(9000, None), (9001, ""), (9002, "12 !!"), (9003, text("fr", 1) * 3000), (None, text("de", 2)), (9002, "...")]
    frame = spark.createDataFrame([r[:2] for r in made[200:]] + odd, "doc_id long, text string")
    found = [(r.doc_id, r.language.lang, r.language.score) for r in identify_languages(frame, model).collect()]
    assert len(found) == len(made) - 200 + len(odd)
    names = {key: name for key, name, _ in found}
    assert sum(names[r[0]] == r[2] for r in made[200:]) >= 98
    assert names[9000] == names[9001] == names[9002] == "und" and names[9003] == "fr" and names[None] == "de"
    assert all(0 <= score <= 1 for _, _, score in found)


def test_thousands_of_mistyped_languages(spark):
    made = [(i * 2 + k, text(name, i), name) for i in range(300) for k, name in enumerate(("en", "de"))]
    mistyped = [(1000 + i, text("fr", i), f"?{i}") for i in range(5000)]
    frame = spark.createDataFrame(made + mistyped, "doc_id long, text string, lang string")
    model = fit_languages(frame, max_languages=40)
    assert len(model.languages) == 40 and {"en", "de"} < set(model.languages)
    sample = sample_each(frame, "lang", "doc_id", 100, 2).collect()
    lowest = {name: sample_rows(frame.where(frame.lang == name), "doc_id", 50).collect() for name in ("en", "de")}
    assert sorted(r.doc_id for r in sample) == sorted(r.doc_id for rows in lowest.values() for r in rows)


def test_no_language_known(spark):
    assert fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string")) is None
    frame = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert fit_languages(frame) is None
    assert identify_languages(frame, None).first().language.lang == "und"
    assert family_of("qq") == "qq"


def test_close_languages_get_their_own_machine():
    for a, b in ("id", "ms"), ("hi", "mr"), ("fi", "et"), ("nb", "nn"):
        assert family_of(a) == family_of(b) != a
    # Made-up languages without a declared family; the first two differ in one ending.
    endings = {"qaa": ["zq", "vv", "kx", "jj", "wu"], "qab": ["zq", "vv", "kx", "jj", "wo"],
               "qac": ["th", "ing", "er", "and"], "qad": ["sch", "ung", "ein", "ü"]}
    source = random.Random(1)
    made = [(name, " ".join("".join(source.choices(parts, k=3)) for _ in range(30))) for _ in range(60) for name, parts in endings.items()]
    profiles, names = ngram_profiles(pa.array([text for _, text in made])), np.array([name for name, _ in made])
    model = LanguageTree(profiles[:160], names[:160])
    assert set(model.pairs) == {("qaa", "qab")}
    assert (model.predict(profiles[160:])[0] == names[160:]).mean() > 0.97
