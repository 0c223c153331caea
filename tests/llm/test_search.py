"""Best matches against all inner products of made-up vectors."""

import math
import random

import pytest

from roadlake.llm import search


def slow(rows, k):
    good = {i: [int(x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in (i for i in good if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        out.update({(q, r): (i, -s) for r, (s, i) in enumerate(scores[:k], 1)})
    return out


@pytest.mark.parametrize("n, size, together", [(900, 100, 8192), (300, 3, 20), (4, 9, 8192), (60, 1e8, 8192)])
def test_equals_all_products(spark, monkeypatch, n, size, together):
    monkeypatch.setattr(search, "TOGETHER", together)
    monkeypatch.setattr(search, "ANNULUS", 16)
    monkeypatch.setattr(search, "FIRST_LOOK", 40)
    rng = random.Random(n)
    centres = [[rng.gauss(0, size) for _ in range(6)] for _ in range(5)]
    rows = [(i, [float(round(c + rng.gauss(0, size / 9))) for c in rng.choice(centres)]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(40)] if n > 10 else []
    rows += [(5000, None), (5005, [1.0, None]), (5010, [float("nan")] * 6), (5015, [float("inf")] * 6), (5020, []), (5025, [2.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, vector array<double>, rank int").repartition(4)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search.top_k(table, table.where("vec_id % 5 = 0"), 5).collect()}
    assert got == slow(rows, 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<double>")
    one = spark.createDataFrame([(1, [1.0])], none.schema)
    assert search.top_k(none, none).count() == search.top_k(one, none).count() == search.top_k(none, one).count() == search.top_k(one, one).count() == 0
