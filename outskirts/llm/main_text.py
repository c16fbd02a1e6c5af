"""Extracts the main text of web pages by minimum-cut labeling.

A classifier scores each block from its text and surrounding markup, and the log-odds become the block's
capacity to the content or boilerplate terminal. Smoothness edges connect neighbors in reading order and
in the DOM tree. Solving for maximum flow gives the minimum-cost labeling, so a short line inside an
article is kept and a long line inside a menu is dropped.
"""

from collections.abc import Sequence
from itertools import compress, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from outskirts.arguments import validate_count
from outskirts.functions.draws import DEFAULT_SEED, draw
from outskirts.llm.attention import sigmoid
from outskirts.llm.block_graph import MARKUP_WEIGHTS, TEXT_WEIGHTS, BlockGraph
from outskirts.llm.min_cut import min_cut_source_side
from outskirts.llm.words import make_text_udf

DEFAULT_WEIGHTS = (*TEXT_WEIGHTS.values(), *MARKUP_WEIGHTS.values())

_CAPACITY_SCALE = 100
_PRIOR_STRENGTH = 0.1


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = 1_000,
    max_blocks_per_page: int = 100,
    seed: int = DEFAULT_SEED,
) -> tuple[float, ...]:
    """Fit weights for `extract_main_text` on `(page_id, html)` rows, using semantic markup as weak labels.

    Blocks inside an article are labeled as content, and those in menus, footers and similar elements as
    boilerplate. The learned text weights also apply to pages without such markup. Training uses a hash-based
    sample of at most `max_pages` pages and `max_blocks_per_page` evenly spaced blocks per page. The model is
    a logistic regression regularized toward `DEFAULT_WEIGHTS`, which are returned if there are no examples.
    """
    validate_count(max_pages=max_pages, max_blocks_per_page=max_blocks_per_page)

    def serialize_examples(html: str | None) -> bytes:
        graph = BlockGraph(html or "")
        rows = np.column_stack([graph.features, labels := graph.labels()])[
            ~np.isnan(labels)
        ]
        # Labels come from the markup, so zero the markup features to avoid leakage. They keep their default weights.
        rows[:, len(TEXT_WEIGHTS) : -1] = 0
        return rows[:: len(rows) // max_blocks_per_page + 1].tobytes()

    hashed_df = pages.selectExpr(
        f"{draw('block sample', seed, 'page_id')} AS draw", "html"
    )
    sample_df = hashed_df.filter(col("draw") * pages.count() < max_pages)
    examples_udf = make_text_udf(
        lambda htmls: pa.array(map(serialize_examples, htmls.to_pylist()), pa.binary()),
        "binary",
    )
    examples_df = (
        sample_df.select("draw", examples_udf("html").alias("rows"))
        .distinct()
        .orderBy("draw", "rows")
        .limit(max_pages)
    )
    rows = np.frombuffer(b"".join(row.rows for row in examples_df.collect())).reshape(
        -1, len(DEFAULT_WEIGHTS) + 1
    )
    return tuple(_fit_logistic_regression(rows[:, :-1], rows[:, -1]).tolist())


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton-style steps with a fixed upper bound on the Hessian, which guarantees descent."""
    prior = np.array(DEFAULT_WEIGHTS)
    n_samples = max(len(labels), 1)
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / (4 * n_samples) + _PRIOR_STRENGTH * np.eye(len(prior))
    )
    weights = prior.copy()
    for _ in range(50):
        errors = sigmoid(features @ weights) - labels
        weights -= inv_hessian_bound @ (
            errors @ features / n_samples + _PRIOR_STRENGTH * (weights - prior)
        )
    return weights


def extract_page_text(
    html: str | None, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> str:
    """Return the content blocks of a single page, one per line."""
    graph = BlockGraph(html or "")
    terminal_capacities = (
        np.rint(graph.features @ weights * _CAPACITY_SCALE).astype(int).tolist()
    )
    edges = ((u, v, round(cost * _CAPACITY_SCALE)) for u, v, cost in graph.edges())
    lines = groupby(
        compress(graph.blocks, min_cut_source_side(terminal_capacities, edges)),
        attrgetter("line"),
    )
    return "\n".join(
        " ".join("".join(block.written for block in line_blocks).split())
        for _, line_blocks in lines
    )


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add a `text` column with each page's article, without menus, notices, ads, forms, comments, scripts or markup.

    Character references are decoded, whitespace and line breaks within a block collapse to one space,
    and blocks are joined in document order by a single newline. Each `html` value is processed
    independently and in full, even if it is long, deeply nested or malformed. Null HTML or a page with
    no content gives empty text. Blocks tied between content and boilerplate are dropped. An existing
    `text` column is replaced and all others are preserved. Empty input gives empty output.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", make_text_udf(extract_batch, "string")("html"))
