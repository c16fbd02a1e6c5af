"""Tests for risk-controlled cutoffs: the exact binomial test, the per-stratum guarantee, and edge-case rows."""

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col

from outskirts.functions.draws import draw
from outskirts.functions.sql import create_literal_df, with_columns
from outskirts.llm.quality_rules import (
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    add_text_statistics,
)
from tests.support import to_sorted_tuples


def exact_binomial_cdf(k, n):
    return float(
        Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 60), (1, 1), (3, 200), (10, 200), (930, 20_000)]
    cdf_df = create_literal_df(spark, "k long, n long", cases).withColumn(
        "p", binomial_cdf(col("k"), col("n"), 0.05)
    )
    assert [row[2] for row in to_sorted_tuples(cdf_df)] == pytest.approx(
        [exact_binomial_cdf(k, n) for k, n in cases], rel=1e-9
    )


def test_stratum_gets_cutoffs_only_if_they_meet_risk_bound(spark):
    # Bad documents have more symbols than good ones, but in "code" both classes have high counts. In "mixed"
    # the distributions overlap so much that rejecting most bad documents would reject too many good ones.
    population = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 500 = 0 THEN 'rare' ELSE array('code', 'mixed', NULL)[int(id % 3)] END AS lang",
        f"int({draw('label', 0, 'id')} < 0.6) AS quality",
        f"{draw('symbols', 0, 'id')} AS luck",
    )
    symbols_expr = """CASE WHEN lang = 'mixed' THEN 300 * if(quality = 1, luck * luck, sqrt(luck))
                      ELSE if(lang <=> 'code', 300, 0) + 100 * luck + 150 * (1 - quality) END"""
    constants = dict(n_words=200, word_chars=1000, n_letters=500, n_lines=1)
    constants |= dict(n_capitals=0, n_dup_lines=0, n_repeat_words=0)
    stats_df = with_columns(
        population,
        n_symbols=f"bigint({symbols_expr})",
        base_failed="false",
        kept="'old'",
        **constants,
    )
    cutoffs = calibrate_cutoffs(stats_df, population.filter("doc_id < 9000"))
    cutoffs_table = cutoffs.toArrow()

    assert [row[0] for row in to_sorted_tuples(cutoffs_table, "stratum")] == [
        '{"lang":"code"}',
        '{"lang":"mixed"}',
        "{}",
    ]
    for n_good, n_good_rejected, p_value in to_sorted_tuples(
        cutoffs_table, "good", "good_rejected", "p_value"
    ):
        assert (
            4 * exact_binomial_cdf(n_good_rejected, n_good) * (1 - 1e-9)
            <= p_value
            <= 0.05
        )
    verdicts_df = apply_cutoffs(stats_df.filter("doc_id >= 9000"), cutoffs)
    keep_rates_df = verdicts_df.groupBy("lang", "quality").agg(
        avg(col("kept").cast("int"))
    )
    keep_rates = {
        (lang, quality): rate for lang, quality, rate in to_sorted_tuples(keep_rates_df)
    }
    assert keep_rates["rare", 0] == keep_rates["rare", 1] == 1
    assert all(
        keep_rates[lang, 1] > 0.99 and keep_rates[lang, 0] < 0.01
        for lang in ("code", None)
    )
    assert keep_rates["mixed", 1] >= 0.95


def test_add_text_statistics_overwrites_only_its_output_columns(spark):
    rows = [("Ab, é\nAb, é", "x", 1)] * 2 + [(None, "x", 2)]
    docs = create_literal_df(spark, "text string, n_words string, row int", rows)
    actual = to_sorted_tuples(
        add_text_statistics(docs),
        "row",
        "n_words",
        "n_capitals",
        "n_letters",
        "n_lines",
        "base_failed",
    )
    assert actual == [(1, 4, 2, 6, 2, True)] * 2 + [(2, 0, 0, 0, 0, True)]
