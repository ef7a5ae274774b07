"""Links and nearest vectors against comparisons of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from freightlens.llm.components import connected_components
from freightlens.llm.vectors import link_vectors, nearest_by_product

ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [1.0, None] * 8, 1), (9004, [float("nan")] * 16, 1), (9005, [1.0] * 16, None),
       (9006, [1.0] * 16, None), (9007, [1.0] * 4, 1), (9008, [], 1), (9009, [float("inf")] + [1.0] * 15, 1)]


def make():
    random = np.random.default_rng(5)
    base = random.normal(size=(60, 16))
    rows = np.concatenate([base, base[:20] + 0.04 * random.normal(size=(20, 16)), np.repeat(base[:1], 30, 0),
                           base[1] + 0.1 * random.normal(size=(80, 16))])
    return [(int(i), [float(np.float32(v)) for v in x], int(i) % 2) for i, x in zip(random.permutation(len(rows)), rows)]


def test_links(spark):
    rows = make()
    frame = spark.createDataFrame([(*r, "clash") for r in rows + ODD], "vec_id long, embedding array<float>, label int, n_links string")
    found = {r.vec_id: r for r in link_vectors(frame).collect()}
    assert len(found) == len(rows) + len(ODD)
    ids, x, label = (np.array(c) for c in zip(*rows))
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    exact = linked.sum(1)
    counted = np.array([found[i].n_links for i in ids])
    assert (counted <= exact).all() and counted.sum() >= 0.97 * exact.sum()
    reach = np.array([found[i].component_id for i in ids])
    assert all(found[i].kept == (found[i].component_id == i) for i in ids)
    for i in range(len(ids)):
        assert counted[i] == 0 or reach[i] <= ids[linked[i]].max()
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in ODD)
    assert link_vectors(frame.limit(0)).count() == 0


def test_nearest(spark):
    rows = make()
    frame = spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>, label int")
    found = nearest_by_product(frame, F.col("vec_id") % 7 == 0).collect()
    usable = rows + [r for r in ODD if r[0] in (9002, 9005, 9006)]
    whole = {r[0]: np.floor(np.array(r[1]) * 256).astype(int) for r in usable}
    expected = []
    for q in whole:
        if q % 7 == 0:
            best = sorted((-int(whole[q] @ whole[c]), c) for c in whole if c != q)[:5]
            expected += [(q, i + 1, c, -s) for i, (s, c) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert nearest_by_product(frame.limit(0), F.col("vec_id") > 0).count() == 0
    assert nearest_by_product(frame.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (95, 100), (7, 7), (200, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 41)}, 90: 90, 95: 90, 100: 90}
