"""The stages in order on made-up documents: junk and copies go, repeated passages are cut."""

from corpus_pipeline import STAGES, cut_repeated_passages, keep_one_of_near_copies, run


def test_run(spark, words, tmp_path):
    passage = words(1, 70)
    rows = [(i, words(100 + i, 200), "en", "ab"[i % 2], 0) for i in range(120)]
    # Made-up junk documents.
    rows += [(200 + i, words(400 + i, 200).upper().replace(" ", "!! "), "en", "a", 0) for i in range(40)]
    rows += [(300 + i, rows[i][1], "en", "b", 0) for i in range(5)]
    rows += [(400 + i, words(600 + i, 100) + " " + passage, None, None, 0) for i in range(5)] + [(500, None, "en", "a", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(r[0], int(not 200 <= r[0] < 300)) for r in rows[:160:2]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"{at}"))
        found = spark.read.parquet(str(tmp_path / f"{at}"))
        assert at == len(STAGES) - 1 or found.columns == docs.columns
        docs = found
        kept.append({r.doc_id: r for r in found.collect()})
    good = {r[0] for r in rows if not 200 <= r[0] < 300}
    assert set(kept[0]) - {500} == good - {500}
    assert set(kept[1]) - {500} == good - set(range(300, 305)) - {500}
    assert passage in kept[2][400].text and all(passage[:50] not in kept[2][400 + i].text for i in range(1, 5))
    assert kept[2][404].n_chars == len(kept[2][404].text)
    assert all(r.n_tokens == len(r.token_ids) for r in kept[4].values())
    assert run(spark, str(tmp_path)).count() == docs.count()


def test_rows_that_share_an_id(spark, words):
    passage = words(1, 70)
    texts = {name: words(i, 200) for i, name in enumerate("abcde", 2)}
    rows = [(1, texts["a"]), (2, texts["b"]), (2, texts["b"]), (3, texts["a"] + " more"), (3, texts["c"]),
            (4, texts["d"] + " " + passage), (4, texts["e"] + " " + passage), (None, texts["c"])]
    docs = spark.createDataFrame([(*row, "en", "a", len(row[1])) for row in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = keep_one_of_near_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted(rows[i] for i in (0, 1, 4, 5, 6))
    cut = cut_repeated_passages(spark, kept, "").collect()
    assert len(cut) == 5 and sum(passage in r.text for r in cut) == 1
