"""Test whitening on inputs prone to floating-point cancellation or overflow, zero variance and edge-case rows."""

import numpy as np
import pytest

from outskirts.functions.sql import create_literal_df
from outskirts.llm.whitening import (
    FixedPointEncoding,
    Moments,
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
)
from tests.llm import brute_force
from tests.support import assert_same_rows, to_sorted_tuples


def make_vectors_df(spark, vectors):
    return create_literal_df(
        spark, "vec_id long, embedding array<double>", enumerate(vectors)
    )


@pytest.mark.parametrize(("offset", "spread"), [(3e10, 0.01), (-5, 1e9)])
def test_large_mean_and_values_stay_exact_regardless_of_partitioning(
    spark, offset, spread
):
    rng = np.random.default_rng(0)
    vectors = (
        offset
        + spread
        * rng.normal(size=(200, 5))
        @ (np.eye(5) + 0.3 * rng.normal(size=(5, 5)))
    ).tolist()
    df = make_vectors_df(spark, vectors)
    model = fit_whitening(df)
    repartitioned_model = fit_whitening(df.repartition(3), shift=77)
    actual = [
        (vec_id, axis + 1, model.n, deviation, value, model.explained[axis])
        for vec_id, whitened, deviation in to_sorted_tuples(
            whiten(df, model).drop("embedding")
        )
        for axis, value in enumerate(whitened)
    ]
    assert_same_rows(actual, brute_force.whitened_embeddings(dict(enumerate(vectors))))
    assert np.array_equal(model.axes, repartitioned_model.axes) and np.array_equal(
        model.variances, repartitioned_model.variances
    )


@pytest.mark.parametrize(
    ("vectors", "whitened", "explained"),
    [
        ([[1, 2], [3, 6]], [[-1, 0], [1, 0]], [1, 0]),
        ([[1, 2]] * 2, [[0, 0]] * 2, [0, 0]),
    ],
)
def test_zero_variance_component_is_zeroed_and_reflected_in_identity_error(
    spark, vectors, whitened, explained
):
    df = make_vectors_df(spark, vectors)
    model = fit_whitening(df)
    assert np.allclose(
        [row[2] for row in to_sorted_tuples(whiten(df, model))], whitened
    )
    assert (
        np.allclose(model.explained, explained)
        and identity_error(whiten(df, model), 2) == 1
    )


def test_merging_serialized_batch_moments_matches_full_table_fit(spark):
    rng = np.random.default_rng(1)
    batches = [
        [],
        rng.normal(3e10, 1e6, (40, 4)).tolist(),
        [[1.0, 2.0, 3.0, 4.0], None, [1.0]],
    ]
    batches.append(rng.normal(-7, 1e9, (91, 4)).tolist())
    serialized_moments = [
        compute_moments(
            make_vectors_df(spark, vectors), FixedPointEncoding(4, 1024, 0)
        ).to_json()
        for vectors in batches
    ]
    first, *rest = map(Moments.from_json, serialized_moments)
    merged_model = sum(rest, first).fit(4)
    full_model = fit_whitening(make_vectors_df(spark, sum(batches, [])))
    for field in ("n", "center", "remainder", "axes", "variances"):
        assert np.array_equal(getattr(merged_model, field), getattr(full_model, field))
    quantized_vectors = np.floor(
        1024
        * np.array([vector for vector in sum(batches, []) if len(vector or ()) == 4])
    )
    assert merged_model.n == 132 and np.allclose(
        merged_model.variances[::-1],
        np.linalg.eigvalsh(np.cov(quantized_vectors.T, bias=True)),
    )
    with pytest.raises(ValueError, match="cannot add"):
        first + Moments(FixedPointEncoding(4, 512, 0), 0, first.sums, first.spreads)


def test_equal_variances_still_yield_identity_covariance(spark):
    df = make_vectors_df(spark, np.vstack([np.eye(4), -np.eye(4)]).tolist())
    assert identity_error(whiten(df, fit_whitening(df, components=3)), 3) < 1e-14


def test_drops_invalid_rows_and_preserves_extra_columns(spark):
    vectors = [
        (None, [1.0]),
        (5, [3.0]),
        (5, [3.0]),
        (6, [1.0]),
        (7, [1e30]),
        (8, None),
        (9, [0.0, 0.0]),
    ]
    vectors += [(10, []), (11, [None, 1.0]), (12, [float("nan"), 1.0, 1.0])] * 6
    df = create_literal_df(spark, "vec_id long, embedding array<float>", vectors)
    df = df.selectExpr("*", "'a' AS row", "'b' AS new", "'c' AS whitened")
    actual = to_sorted_tuples(
        whiten(df, fit_whitening(df, scale=1)),
        "vec_id",
        "whitened",
        "deviation",
        "row",
        "new",
    )
    assert actual == [
        (vec_id, [vector[0] - 2], 16, "a", "b") for vec_id, vector in vectors[:4]
    ]
