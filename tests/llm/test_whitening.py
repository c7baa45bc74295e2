"""Whitening against NumPy on the whole matrix, on rows made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from sparkwrangle.llm.whitening import whiten

SCHEMA = "vec_id bigint, vector array<bigint>, key string, copies string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "k", "c") for row in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitened_vectors(spark, count_copies):
    pick = np.random.default_rng(1)
    mixed = pick.normal(0, 9, (300, 6)) @ pick.normal(0, 1, (6, 6))
    rows = [(k, [1_000_000 + int(x) for x in v]) for k, v in enumerate(mixed)]
    rows += [(1000 + k, rows[3][1]) for k in range(200)] + [rows[5]] * 2 + [(None, rows[7][1])]
    odd = [(2000, None), (2001, []), (2002, [1, None, 3, 4, 5, 6]), (2003, [1, 2]), (2004, [2**62] * 6)]
    got = whiten(table(spark, rows + odd), 4, count_copies).collect()
    assert Counter((r.vec_id, r.component) for r in got) == Counter((k, c) for k, _ in rows for c in range(1, 5))
    values = np.array([v for _, v in rows])
    fit = values if count_copies else np.unique(values, axis=0)
    n, sums = len(fit), fit.sum(0)
    strength, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    by_id = dict(rows)
    for r in got:
        x, e, axis = np.array(by_id[r.vec_id]), strength[-r.component], axes[:, -r.component]
        assert (r.n, r.deviation) == (n, ((n * x - sums) ** 2).sum())
        assert abs(r.whitened) == pytest.approx(abs((x - sums / n) @ axis) / e**0.5, rel=1e-6, abs=1e-7)
        assert r.explained == pytest.approx(e / strength.sum()) and r.identity_error < 1e-8


def test_vectors_without_variance(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, None)])).count() == 0
    assert whiten(table(spark, [(k, [5, 6]) for k in range(9)])).count() == 0
    line = whiten(table(spark, [(k, [k, -k, 7]) for k in range(9)])).collect()
    assert len(line) == 9 and {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)


def test_deviation_beyond_a_bigint_is_null(spark):
    rows = whiten(table(spark, [(0, [0]), (1, [2**39]), (2, [5])])).collect()
    assert {r.deviation for r in rows} == {None}
