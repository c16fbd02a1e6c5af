"""PCA whitening of embeddings, with a covariance matrix derived from exact sums of squares.

Values are quantized to fixed-point integers. Each dimension and each pairwise sum of dimensions is centered,
squared and summed. Since var(a + b) = var(a) + var(b) + 2 cov(a, b), differences of these totals give all
cross-covariances. Integer arithmetic avoids catastrophic cancellation and makes the fit independent of partitioning.
The totals of two tables also merge exactly, so a growing table can be fitted incrementally without a rescan.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from outskirts.arguments import validate_count
from outskirts.functions.sql import aggregate
from outskirts.kernels.batches import build_list_array, records

# Upper bound on fixed-point values, chosen so that their totals fit in a 38-digit decimal.
MAX_ENCODED_VALUE = 2**45
_EXACT = "decimal(38, 0)"
_ARROW_EXACT = pa.decimal128(38, 0)


@dataclass(frozen=True)
class FixedPointEncoding:
    """Encoding for vectors of length `dimensions` that maps each value c to the integer `floor(scale * c) + shift`."""

    dimensions: int
    scale: int
    shift: int

    def read(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a validity mask and the valid vectors encoded as rows of an integer matrix."""
        is_valid = vectors.value_lengths().fill_null(-1).to_numpy() == self.dimensions
        values = (
            vectors.filter(is_valid)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .astype(float)
        )
        values = values.reshape(-1, self.dimensions)
        in_range = (np.abs(values) < MAX_ENCODED_VALUE / self.scale).all(axis=1)
        is_valid[is_valid] = in_range
        return (
            is_valid,
            np.floor(self.scale * values[in_range]).astype(np.int64) + self.shift,
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted to `n` vectors that sum to `n * center + remainder`. `axes` has one unit eigenvector per column."""

    encoding: FixedPointEncoding
    n: int
    center: np.ndarray
    remainder: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (self.total_variance or 1)


@dataclass(frozen=True)
class Moments:
    """Exact integer sufficient statistics for `n` vectors: their `sums`, and variances scaled by `n * n`.

    `spreads` holds the variances as an upper triangle: single dimensions on the diagonal, pairwise sums off it.
    """

    encoding: FixedPointEncoding
    n: int
    sums: np.ndarray
    spreads: np.ndarray

    def __add__(self, other: Self) -> Self:
        """Merge the moments of two tables. The result is identical to computing them over the union."""
        if self.encoding != other.encoding:
            raise ValueError(
                f"cannot add moments of {self.encoding} and of {other.encoding}"
            )
        n, sums = self.n + other.n, self.sums + other.sums
        return type(self)(
            self.encoding,
            n,
            sums,
            n * (self._squares() + other._squares()) - _pairwise_sums(sums) ** 2,
        )

    def _squares(self) -> np.ndarray:
        return (self.spreads + _pairwise_sums(self.sums) ** 2) // (self.n or 1)

    def fit(self, components: int) -> WhiteningModel:
        """Fit a model with the top `components` principal components (see `fit_whitening`)."""
        validate_count(components=components)
        center, remainder = np.array(
            [divmod(total, self.n or 1) for total in self.sums]
        ).T
        covariance = _recover_covariance(
            self.spreads, self.encoding.dimensions, self.n or 1
        )
        variances, axes = np.linalg.eigh(covariance)
        variances = variances[::-1][:components]
        axes = axes[:, ::-1][:, :components]
        variances[
            variances <= variances[0] * self.encoding.dimensions * np.finfo(float).eps
        ] = 0
        signs = np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(axis=0)[None], axis=0)
        )
        return WhiteningModel(
            self.encoding,
            self.n,
            center,
            remainder,
            axes * signs,
            variances,
            float(np.trace(covariance)),
        )

    def to_json(self) -> str:
        """Serialize to JSON for storage between incremental loads. `from_json` restores it losslessly."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize moments written by `to_json`."""
        data = json.loads(text)
        sums, spreads = (np.array(data[name], object) for name in ("sums", "spreads"))
        return cls(FixedPointEncoding(**data["encoding"]), data["n"], sums, spreads)


def compute_moments(df: DataFrame, encoding: FixedPointEncoding) -> Moments:
    """Compute the moments of the `embedding` vectors that are valid for `encoding`. Empty input gives `n` = 0.

    The first scan computes the mean, and the second sums squared deviations from the floor of the mean.
    """
    embeddings_df = df.select("embedding")
    n, *sums = _sum_terms(
        embeddings_df,
        encoding,
        lambda x: [len(x), *_upcast_on_overflow(x, len(x), 1).sum(axis=0)],
    )
    center, remainder = np.array([divmod(total, n or 1) for total in sums]).T
    sums_of_squares = _sum_terms(
        embeddings_df, encoding, lambda x: _squared_sums(x - center)
    )
    return Moments(
        encoding,
        n,
        np.array(sums, object),
        n * sums_of_squares - _pairwise_sums(remainder) ** 2,
    )


def fit_whitening(
    df: DataFrame, components: int = 8, scale: int = 1024, shift: int = 0
) -> WhiteningModel:
    """Fit the top `components` principal components of the valid `embedding` vectors, at most one per dimension.

    A vector is valid if it has the most common length among finite, non-empty vectors (ties go to the longest)
    and no value that is null, non-finite, or beyond `MAX_ENCODED_VALUE / scale`. Duplicate rows each count. Uses
    the population covariance (divisor n). Each axis is oriented so its largest-magnitude entry is positive, and
    axes of equal variance form an arbitrary orthogonal basis. With no valid vectors, as in empty input, `n` is 0.
    """
    validate_count(components=components, scale=scale)
    return compute_moments(
        df,
        FixedPointEncoding(_most_common_length(df.select("embedding")), scale, shift),
    ).fit(components)


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return the rows with a valid `embedding` (see `fit_whitening`), with `whitened` and `deviation` added.

    `whitened` holds the centered vector's projection onto each axis divided by that axis's standard deviation,
    or 0 for a zero-variance axis. `deviation` is the exact sum of `(n * x - S) ** 2` over the dimensions,
    or null if it exceeds 38 digits. Rows are transformed independently, so empty input gives empty output.
    Existing columns with these two names are replaced, and all others pass through.
    """
    weights = np.divide(
        model.axes,
        np.sqrt(model.variances),
        out=np.zeros_like(model.axes),
        where=model.variances > 0,
    )

    def project(vectors: pa.Array) -> pa.Array:
        is_valid, x = model.encoding.read(vectors)
        centered = x - model.center
        whitened = build_list_array(
            is_valid * len(model.variances),
            ((centered - model.remainder / (model.n or 1)) @ weights).ravel(),
        )
        deviation = np.full(len(is_valid), None)
        deviation[is_valid] = [
            total if total < 10**38 else None
            for total in _sum_squared_deviations(centered, model)
        ]
        return records(whitened=whitened, deviation=pa.array(deviation, _ARROW_EXACT))

    project_udf = arrow_udf(
        project, f"whitened array<double>, deviation {_EXACT}"
    ).asNondeterministic()
    nested_df = df.drop("whitened", "deviation").select(
        struct("*").alias("row"), project_udf("embedding").alias("new")
    )
    return nested_df.filter("size(new.whitened) > 0").select("row.*", "new.*")


def identity_error(whitened_df: DataFrame, components: int) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity, or 0 if empty."""
    error_exprs = [
        f"abs(covar_pop(whitened[{a}], whitened[{b}]) - {int(a == b)})"
        for a, b in combinations_with_replacement(range(components), 2)
    ]
    return whitened_df.selectExpr(f"greatest(0D, {', '.join(error_exprs)})").first()[0]


def _most_common_length(embeddings_df: DataFrame) -> int:
    is_finite = (
        "array_min(embedding) > double('-inf') AND array_max(embedding) < double('inf')"
    )
    # `array_contains` returns null if there is no match and any element is null, so this drops arrays with nulls.
    valid_df = embeddings_df.filter(
        f"{is_finite} AND array_contains(embedding, double('inf')) IS NOT NULL"
    )
    length_counts_df = aggregate(
        valid_df, ["size(embedding) AS length"], "count(*) AS rows"
    )
    return next(
        (
            row.length
            for row in length_counts_df.orderBy(
                ["rows", "length"], ascending=False
            ).take(1)
        ),
        1,
    )


def _upcast_on_overflow(values: np.ndarray, num_terms: int, power: int) -> np.ndarray:
    """Upcast to Python integers if a sum of `num_terms` values raised to `power` could overflow int64."""
    return (
        values.astype(object)
        if num_terms * int(np.abs(values).max(initial=0)) ** power >= 2**63
        else values
    )


def _squared_sums(centered: np.ndarray) -> np.ndarray:
    """Return sums of squares as an upper triangle: single dimensions on the diagonal, pairwise sums off it."""
    columns = _upcast_on_overflow(
        np.ascontiguousarray(centered.T), 4 * len(centered), 2
    )
    totals = []
    for i, column in enumerate(columns):
        pair_sums = columns[i:] + column
        pair_sums[0] = column
        totals.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(totals)


def _sum_terms(
    embeddings_df: DataFrame,
    encoding: FixedPointEncoding,
    compute_terms: Callable[[np.ndarray], list],
) -> np.ndarray:
    """Sum the integers from `compute_terms` exactly over all batches. Each task emits one row per term for any input size."""
    num_terms = len(compute_terms(np.empty((0, encoding.dimensions), np.int64)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_terms, object)
        for batch in batches:
            totals += np.array(
                [*map(int, compute_terms(encoding.read(batch["embedding"])[1]))], object
            )
        yield pa.record_batch(
            {"term": np.arange(num_terms), "total": pa.array(totals, _ARROW_EXACT)}
        )

    partial_sums_df = embeddings_df.mapInArrow(
        sum_partition, f"term long, total {_EXACT}"
    )
    totals_table = aggregate(partial_sums_df, ["term"], "sum(total) AS total").toArrow()
    totals = np.zeros(num_terms, object)
    totals[totals_table["term"].to_numpy()] = [
        *map(int, totals_table["total"].to_pylist())
    ]
    return totals


def _pairwise_sums(values: np.ndarray) -> np.ndarray:
    """Expand one integer per dimension to the `_squared_sums` layout: values on the diagonal, pairwise sums off it."""
    (a, b), values = np.triu_indices(len(values)), values.astype(object)
    return np.where(a == b, values[a], values[a] + values[b])


def _recover_covariance(spreads: np.ndarray, dimensions: int, n: int) -> np.ndarray:
    """Reconstruct the covariance matrix from `Moments.spreads`."""
    a, b = np.triu_indices(dimensions)
    diagonal = spreads[a == b]
    covariance = np.zeros((dimensions, dimensions))
    covariance[a, b] = covariance[b, a] = np.where(
        a == b, 2 * spreads, spreads - diagonal[a] - diagonal[b]
    ) / (2 * n * n)
    return covariance


def _sum_squared_deviations(centered: np.ndarray, model: WhiteningModel) -> np.ndarray:
    """Sum `(n * centered - remainder) ** 2` per row, expanded so that only three terms per row need big integers."""
    dimensions = len(model.remainder)
    remainder = model.remainder.astype(object)
    squared_norms = (
        np.square(_upcast_on_overflow(centered, dimensions, 2))
        .sum(axis=1)
        .astype(object)
    )
    cross_terms = (
        _upcast_on_overflow(centered, dimensions * model.n, 1) @ model.remainder
    ).astype(object)
    return (
        model.n**2 * squared_norms - 2 * model.n * cross_terms + remainder @ remainder
    )
