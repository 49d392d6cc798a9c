"""Whitening against a plain eigendecomposition of all vectors in one place."""

import numpy as np
import pytest

from tickforge.llm import whitening

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def _expected(rows, wanted):
    kept = [(key, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for key, v, _ in rows
            if v is not None and None not in v and np.isfinite(v).all()]
    fitted = np.unique([x for _, x in kept], axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    count = min(wanted, int((values > 1e-9 * values[0]).sum()))
    return {(key, c + 1): (n, int(((n * x - sums) ** 2).sum()), (x - sums / n) @ vectors[:, c] / np.sqrt(values[c]), values[c] / values.sum())
            for key, x in kept for c in range(count)}


@pytest.mark.parametrize("width, rank", [(12, 12), (12, 3), (2, 2)])
def test_components_match_an_eigendecomposition(spark, tmp_path, width, rank):
    draw = np.random.default_rng(width * rank)
    points = draw.standard_normal((300, rank)) @ draw.standard_normal((rank, width)) * np.linspace(1, 2, width)
    if rank < width:
        points = np.round(points[:, :rank]) @ np.eye(rank, width)     # whole numbers stay on their plane when cut to the grid
    rows = [(i, [float(e) for e in v], 0) for i, v in enumerate(points)] + [(1000 + i, rows_v, 1) for i, rows_v in enumerate(
        [None, [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] + [0.0] * (width - 1)] + [[0.0] * width] * 200)]
    spark.createDataFrame(rows, EMBEDDINGS).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {(r.vec_id, r.component): r for r in whitening.whitened_embeddings(spark, str(tmp_path)).collect()}
    expected = _expected(rows, 4)
    assert got.keys() == expected.keys()
    signs = {c: np.sign(got[0, c].whitened * expected[0, c][2]) for _, c in got}
    for key, (n, deviation, white, explained) in expected.items():
        row = got[key]
        assert (row.n, row.deviation) == (n, deviation)
        assert row.whitened == pytest.approx(signs[key[1]] * white, abs=1e-8)
        assert row.explained == pytest.approx(explained, rel=1e-9) and row.identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3, [[]]])
def test_no_rows_without_any_spread(spark, tmp_path, vectors):
    spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], EMBEDDINGS).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_deviation_is_exact_or_null():
    rows = np.array([[1 << 20, -3], [5, 7]])
    assert whitening._deviation(rows, 1000, [10, 20]) == [((1000 << 20) - 10) ** 2 + 3020 ** 2, 4990 ** 2 + 6980 ** 2]
    assert whitening._deviation(rows, 1 << 40, [10, 20])[0] is None
