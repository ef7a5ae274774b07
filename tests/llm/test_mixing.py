"""The mixture's totals, limits and shards on made-up sources of uneven size."""

import random
from collections import Counter

import numpy as np
import pytest

from freightlens.llm.mixing import mix_sources, source_targets, split_quotas, write_order


def documents(spark):
    source = random.Random(1)
    rows = [(i, "w " * source.choice([1, 5, 40, 300]), name, "clash") for i, name in
            enumerate(["a"] * 1500 + ["b"] * 40 + [None] * 30 + ["Z"] * 200 + ["é"])]
    rows += [(9001, None, "a", "x"), (9002, "", "b", "x"), (9003, None, "nothing", "x"), (5, "again w", "a", "x"), (None, "w w", "b", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mix string"), len(rows)


def test_mixture(spark):
    frame, n = documents(spark)
    rows = mix_sources(frame, shards=8).collect()
    assert len(rows) == n
    sizes, taken, smallest = Counter(), Counter(), {}
    for row in rows:
        assert row.mix.size == len((row.text or "").split()) and row.mix.taken <= 3 * row.mix.size
        assert row.mix.taken == row.mix.size * len(row.mix.shards) and all(0 <= s < 8 for s in row.mix.shards)
        sizes[row.source] += row.mix.size
        taken[row.source] += row.mix.taken
    targets = source_targets(dict(sizes))
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    for row in rows:
        assert row.mix.source_size == sizes[row.source] and abs(row.mix.target - targets[row.source]) < 1e-6
    for name in sizes:
        assert taken[name] <= targets[name] + 1e-6
        assert targets[name] - taken[name] <= (5 if sizes[name] > 300 else 300), name
    again = mix_sources(frame.repartition(7), shards=8)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    written = write_order(again)
    assert written.count() == sum(len(r.mix.shards) for r in rows) and "mix" not in written.columns


def test_one_long_document_leaves_no_gap(spark):
    """The long document holds a third of its source's words and often lies where the open words end."""
    rows = [(f"{name}{i}", "w " * (15_000 if i == 0 else 5 + i % 11), name) for name in "abcdefg" for i in range(3000)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id string, text string, source string"), shards=4).select("source", "mix").collect()
    for name in "abcdefg":
        mixes = [row.mix for row in found if row.source == name]
        passes = int(mixes[0].target // mixes[0].source_size)
        assert {len(m.shards) for m in mixes} <= {passes, passes + 1}
        left_out = [m.size for m in mixes if len(m.shards) == passes]
        assert 0 <= mixes[0].target - sum(m.taken for m in mixes) < min(left_out), name
    words = Counter()
    for row in found:
        for shard in row.mix.shards:
            words[shard] += row.mix.size if row.mix.size < 15_000 else 0
    assert max(words.values()) < 1.5 * min(words.values())


def test_targets_and_quotas(spark):
    assert source_targets({"b": 100, "a": 1, None: 100}) == pytest.approx({"a": 3.0, "b": 79.2, None: 118.8})
    assert source_targets({"a": 0}) == {"a": 0.0}
    quotas = split_quotas(np.array([1000, 10, 0]), 7, 3)
    assert quotas.sum(0).tolist() == [1000, 10, 0] and np.ptp(quotas.sum(1)) <= 3
    assert mix_sources(documents(spark)[0].limit(0)).count() == 0
