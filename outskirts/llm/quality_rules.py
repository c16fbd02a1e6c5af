"""Rule-based quality filtering with risk-controlled cutoffs, using only built-in Spark functions.

One split of the labelled documents is used to propose a few candidate cutoff sets per stratum, from
lenient to strict. The rest form a holdout on which an exact binomial test checks that each set has a
low false rejection rate. The sets are tested in that fixed order and the error probability is divided
among the strata, so the guarantee holds for all strata at once (Angelopoulos et al., "Learn then Test", 2021).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from outskirts.arguments import validate_fraction
from outskirts.functions.draws import DEFAULT_SEED, draw
from outskirts.functions.sql import (
    aggregate,
    explode_literals,
    with_columns,
    literal,
    over_clause,
)
from outskirts.llm.corpus import clean_quality_labels
from outskirts.llm.expressions import (
    find_all_matches,
    covered_length,
    let,
    null_to_empty,
)
from outskirts.operators.joins import lookup, store
from outskirts.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule computes a ratio between 0 and 1. A document is rejected if the ratio exceeds the rule's cutoff.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "non_letters": "1 - n_letters / greatest(word_chars, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
    "long_words": "1 - n_words / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}

# Bad documents a cutoff must reject per good document it rejects. Each cost yields one candidate cutoff set.
FALSE_REJECTION_COSTS = (1e12, 100.0, 10.0, 1.0)
PROPOSAL_FRACTION = 1 / 3
# A rule is disabled for a stratum if it rejects less than this fraction of the stratum's bad documents.
MIN_RULE_RECALL = 0.02

_WORD_CHAR = r"[^\x20\x09-\x0D]"
_NUM_BINS = 1000
_SIGNALS_SQL = f"array({', '.join(RULES.values())})"
_RULE_NAMES_SQL = f"array({', '.join(map(repr, RULES))})"
_VIOLATED_RULES_SQL = f"filter({_RULE_NAMES_SQL}, (rule, i) -> signals[i] > try_element_at(cutoffs, rule))"


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the rules and a `base_failed` flag, computed over the full `text`.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier
    line, and `n_repeat_words` counts the words covered by any trigram that occurs more than once.
    `base_failed` flags texts that are too short or too repetitive to evaluate further.

    Rows are processed independently. Null text is treated as empty, with all counts 0. Existing columns
    with the same names are overwritten and all others pass through. Empty input returns an empty DataFrame.
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR))

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def build_stats(words: Column, lines: Column) -> Column:
        columns = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in columns.items())
        )

    stats = let(
        find_all_matches(text, f"{_WORD_CHAR}+"),
        lambda words: let(lines, lambda arr: build_stats(words, arr)),
    )
    packed = docs.select(struct("*").alias("row"), inline(array(stats)))
    stat_cols = packed.columns[1:]
    passthrough_cols = [
        packed["row"][name].alias(name)
        for name in docs.columns
        if name.lower() not in stat_cols
    ]
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_columns(
        packed.select(*passthrough_cols, *stat_cols), base_failed=base_failed_sql
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, which are found by sorting so that duplicates are adjacent."""

    def trigram_at(start: Column) -> Column:
        phrase = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(phrase.alias("phrase"), start.alias("start"))

    def find_repeated_spans(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            prev_phrase, next_phrase = (
                get(sorted_trigrams, i + offset)["phrase"] for offset in (-1, 1)
            )
            return (trigram["phrase"] == prev_phrase) | (
                trigram["phrase"] == next_phrase
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["start"]
        return transform(
            starts, lambda start: struct(start.alias("start"), (start + 3).alias("end"))
        )

    trigrams = transform(sequence(lit(0), size(words) - 3), trigram_at)
    return when(
        size(words) > 3, covered_length(let(sort_array(trigrams), find_repeated_spans))
    ).otherwise(0)


def binomial_cdf(k: Column, n: Column, rate: float) -> Column:
    """Return the exact probability of at most `k` events in `n` trials, summed in log space to avoid underflow."""
    log_odds = log(lit(rate / (1 - rate)))

    def add_term(acc: Column, i: Column) -> Column:
        term = acc["term"] + log((n - i + 1) / i) + log_odds
        total = acc["total"]
        new_total = greatest(term, total) + log1p(exp(-F.abs(term - total)))
        return struct(term.alias("term"), new_total.alias("total"))

    log_p0 = n * log1p(lit(-rate))
    summed = F.aggregate(
        sequence(lit(1), k),
        struct(log_p0.alias("term"), log_p0.alias("total")),
        add_term,
    )
    return least(exp(when(k > 0, summed["total"]).otherwise(log_p0)), lit(1.0))


def calibrate_cutoffs(
    statistics: DataFrame,
    labels: DataFrame,
    by: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return `(stratum, cutoffs, good, good_rejected, bad, bad_rejected, p_value)` per stratum with validated cutoffs.

    Strata are the distinct values of the `by` columns, including null. With probability at least
    `1 - error_probability`, every stratum's cutoffs together reject at most `max_false_rejection` of its
    good documents that are not `base_failed`, assuming the labelled ones are a random sample of those.
    Strata with too few labels to pass the test are omitted. All labels are used, duplicate rows count once,
    and ids with null or conflicting `quality` are ignored. If either input is empty, the result is empty.
    """
    validate_fraction(
        max_false_rejection=max_false_rejection, error_probability=error_probability
    )
    if max_false_rejection == 1:
        raise ValueError("max_false_rejection must be below 1")
    eligible = statistics.filter("NOT base_failed").select(
        "doc_id", _stratum_key(by), expr(_SIGNALS_SQL).alias("signals")
    )
    labelled = materialize(
        eligible.distinct().join(clean_quality_labels(labels), "doc_id")
    )
    in_proposal_split = (
        f"{draw('proposal', DEFAULT_SEED, 'doc_id')} < {literal(PROPOSAL_FRACTION)}"
    )
    proposals = store(_propose_cutoffs(labelled.filter(in_proposal_split)))
    num_strata = proposals.count // len(FALSE_REJECTION_COSTS)

    holdout = lookup(
        labelled.filter(f"NOT {in_proposal_split}"),
        proposals,
        ["stratum"],
        spread="doc_id",
    )
    outcomes = aggregate(
        with_columns(holdout, rejected=f"size({_VIOLATED_RULES_SQL}) > 0"),
        ["stratum", "price"],
        "count_if(good) AS good",
        "count_if(good AND rejected) AS good_rejected",
        "count_if(NOT good) AS bad",
        "count_if(NOT good AND rejected) AS bad_rejected",
    )
    tested = outcomes.withColumn(
        "p_value", binomial_cdf(col("good_rejected"), col("good"), max_false_rejection)
    )
    adjusted = with_columns(
        tested,
        p_value=f"{num_strata} * max(p_value) {over_clause(['stratum'], 'price DESC')}",
    )
    passed = adjusted.filter(f"p_value <= {literal(error_probability)}")
    ranked = with_columns(
        passed,
        place=f"row_number() {over_clause(['stratum'], 'bad_rejected - good_rejected DESC, price DESC')}",
    )
    selected = lookup(ranked.filter("place = 1"), proposals, ["stratum", "price"])
    return selected.select(
        "stratum", "cutoffs", "good", "good_rejected", "bad", "bad_rejected", "p_value"
    )


def _stratum_key(by: Sequence[str]) -> Column:
    return (to_json(struct(*by)) if by else lit("{}")).alias("stratum")


def _propose_cutoffs(labelled: DataFrame) -> DataFrame:
    """Return `(stratum, price, cutoffs)` with each rule's highest-gain cutoff, midway between two non-empty bins."""
    signals = labelled.selectExpr(
        "stratum",
        "good",
        f"inline(arrays_zip({_RULE_NAMES_SQL}, signals)) AS (rule, signal)",
    )
    histogram = aggregate(
        with_columns(signals, bin=f"floor(signal * {_NUM_BINS})"),
        ["stratum", "rule", "bin"],
        "count_if(good) AS good",
        "count_if(NOT good) AS bad",
    )
    over_bins_desc = over_clause(["stratum", "rule"], "bin DESC")
    candidates = with_columns(
        histogram,
        cutoff=f"(bin + lead(bin) {over_bins_desc} + 1) / {2 * _NUM_BINS}",
        lost=f"sum(good) {over_bins_desc}",
        caught=f"sum(bad) {over_bins_desc}",
        all_bad=f"sum(bad) {over_clause(['stratum', 'rule'])}",
    )
    scored = with_columns(
        with_columns(candidates, price=explode_literals(FALSE_REJECTION_COSTS)),
        gain="caught - price * lost",
    )
    meets_min_gain = (
        f"cutoff IS NOT NULL AND gain > {literal(MIN_RULE_RECALL)} * all_bad"
    )
    max_gain_sql = f"max(if({meets_min_gain}, (gain, cutoff), NULL))"
    best_per_rule = aggregate(
        scored, ["stratum", "price", "rule"], f"{max_gain_sql}.cutoff AS cutoff"
    )
    cutoffs_sql = "map_from_entries(sort_array(collect_list((rule, cutoff)) FILTER (WHERE cutoff IS NOT NULL)))"
    return aggregate(best_per_rule, ["stratum", "price"], f"{cutoffs_sql} AS cutoffs")


def apply_cutoffs(
    statistics: DataFrame, cutoffs: DataFrame, by: Sequence[str] = ("lang",)
) -> DataFrame:
    """Add `broken_rules` and `kept`, which is true if a row is not `base_failed` and exceeds no cutoff of its stratum.

    Rows in a stratum without cutoffs violate no rules, and a value equal to its cutoff passes. All rows
    are preserved, including duplicates. Existing columns with the same names are overwritten. Empty input
    returns an empty DataFrame.
    """
    input_df = statistics.drop("broken_rules", "kept")
    packed = input_df.select(
        struct("*").alias("row"), _stratum_key(by), expr(_SIGNALS_SQL).alias("signals")
    )
    joined = lookup(
        packed,
        store(cutoffs.select("stratum", "cutoffs")),
        ["stratum"],
        "left",
        spread="row.doc_id",
    )
    evaluated = joined.selectExpr("row.*", f"{_VIOLATED_RULES_SQL} AS broken_rules")
    return with_columns(evaluated, kept="NOT base_failed AND size(broken_rules) = 0")
