"""Rule-based quality filtering with a bounded false rejection rate, using only built-in DataFrame functions.

Two fixed rules apply first: a minimum length and a limit on repeated phrases. The other rules are calibrated per
stratum on labelled documents. The training split proposes a cutoff for each rule. The holdout split then validates
all cutoffs of a stratum jointly, at each step of relaxing or tightening them by a common scale factor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.frames import (
    WORD_PATTERN,
    let,
    scratch_tables,
    unique_column_name,
    sanitize_text,
    window_hashes,
    with_struct_fields,
    extract_words,
)
from cardpulse.llm.labels import clean_labels
from cardpulse.llm.risk_control import (
    select_best_cutoffs,
    find_candidate_cutoffs,
    max_allowed_failures,
)
from cardpulse.operators.skew import join_lookup, broadcast_if_small, join_null_safe
from cardpulse.sources.workspace import checkpointed

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Each calibrated rule limits the ratio of two signals: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_phrases": ("n_repeat_words", "n_words"),
    "stutter": ("n_stutter_words", "n_words"),
}

# Ratios are binned in thousandths, and the scale factor in steps of 1/8 on a log2 scale.
_RATIO_BINS = 1000
_STEPS_PER_DOUBLING = 8
_MIN_FACTOR = 1 / 64


@dataclass(frozen=True)
class CalibrationGuarantee:
    """Bound on the false rejection rate for good documents that pass the fixed rules.

    With probability ``confidence`` over the labelled sample, the calibrated rules jointly reject at most
    ``max_false_rejection`` of these documents, in all strata simultaneously. The labels must be an independent
    sample of each stratum.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_percent: int = 65

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and 0 < self.holdout_percent < 100
        ):
            raise ValueError(
                "The risk must lie in (0, 1), the confidence in (0.5, 1) and the holdout in (0, 100)"
            )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes equal hashes adjacent."""

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def start_if_repeated(entry: Column, i: Column) -> Column:
            matches_prev, matches_next = (
                F.get(sorted_windows, i + step)["window"] == entry["window"]
                for step in (-1, 1)
            )
            return F.when(matches_prev | matches_next, entry["start"])

        return F.sort_array(
            F.array_compact(F.transform(sorted_windows, start_if_repeated))
        )

    def count_covered_words(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_words, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        let(let(F.sort_array(indexed), find_repeat_starts), count_covered_words),
    ).otherwise(0)


def _compute_signals(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(
            window_hashes(words, REPEAT_WINDOW), _count_words_in_repeats
        ),
        "n_stutter_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the signal counts used by the rules, and ``base_failed``, true if a fixed rule fails. Requires no shuffle.

    Words are split on ASCII whitespace. Lines are split on line feeds and counted only if they contain a word; a
    duplicate line equals an earlier one. A repeat word is covered by a five-word window whose 64-bit hash occurs at
    least twice, and a stutter word equals the previous word. Null or empty text has all counts 0 and fails the
    minimum length rule.
    """

    def extract_signals(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let(
            F.array(extract_words(text), lines),
            lambda parts: _compute_signals(text, parts[0], parts[1]),
        )

    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    signals = with_struct_fields(docs, let(sanitize_text(), extract_signals))
    return signals.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _rule_ratio(rule: str) -> Column:
    return F.coalesce(F.try_divide(*RULES[rule]), F.lit(0.0))


def _relaxation_steps(rule: str, proposed: Column) -> Column:
    """Return how many steps a rule's proposed cutoff must be relaxed to pass a document; the minimum if it has none."""
    factor = F.greatest(
        _rule_ratio(rule) / F.try_element_at(proposed, F.lit(rule)), F.lit(_MIN_FACTOR)
    )
    return F.ceil(F.log2(factor) * _STEPS_PER_DOUBLING)


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Per stratum, map each rule to its best ratio cutoff, provided it rejects more bad documents than good ones."""
    grades = F.create_map(
        *(
            part
            for rule in RULES
            for part in (F.lit(rule), F.floor(_rule_ratio(rule) * _RATIO_BINS))
        )
    )
    graded = examples.select(
        "stratum", "is_good", F.explode(grades).alias("rule", "grade")
    )
    best = select_best_cutoffs(
        find_candidate_cutoffs(graded, ["stratum", "rule"]), ["stratum", "rule"]
    )
    entries = F.sort_array(
        F.collect_list(F.struct("rule", (F.col("cutoff") + 1) / _RATIO_BINS))
    )
    return best.groupBy("stratum").agg(F.map_from_entries(entries).alias("proposed"))


def _validate_cutoffs(
    holdout: DataFrame, proposals: DataFrame, guarantee: CalibrationGuarantee
) -> DataFrame:
    """Per stratum, select the best relaxation step that passes an exact binomial test on the holdout.

    The significance level is Bonferroni-corrected across strata. Steps within a stratum need no further correction:
    each rejects a superset of what a looser step rejects, so fixed-sequence testing applies.
    """
    grade = F.greatest(*(_relaxation_steps(rule, F.col("proposed")) for rule in RULES))
    graded = join_lookup(holdout, proposals, ["stratum"]).select(
        "stratum", "is_good", grade.alias("grade")
    )
    alpha = F.lit((1 - guarantee.confidence) / max(proposals.count(), 1))
    max_failures = max_allowed_failures(
        F.col("count"), guarantee.max_false_rejection, alpha
    ).alias("tolerated")
    bounds = (
        holdout.filter("is_good")
        .groupBy("stratum")
        .count()
        .select("stratum", max_failures)
    )
    candidates = join_null_safe(
        find_candidate_cutoffs(graded, ["stratum"]), bounds, ["stratum"]
    )
    best = select_best_cutoffs(
        candidates.filter(F.col("good_rejected") <= F.col("tolerated")), ["stratum"]
    )
    return join_null_safe(
        proposals, best.withColumnRenamed("cutoff", "loosening"), ["stratum"]
    )


def calibrate_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    stratum_col: str = "lang",
    guarantee: CalibrationGuarantee = CalibrationGuarantee(),
) -> DataFrame:
    """Build the calibration table for ``apply_rules`` from all labelled documents; ``label_col`` is 1 for good ones.

    Each stratum's row has its per-rule ``cutoffs`` and holdout statistics: ``n_good``, ``tolerated`` (the maximum
    false rejections allowed), ``good_rejected`` and ``bad_rejected``. Strata with too few labels to establish the
    guarantee are omitted, so only the fixed rules apply to them. Null is a separate stratum. Null or conflicting
    labels are ignored, and duplicate texts count once. The result is empty if either input is empty.
    """
    texts = docs.select(
        "doc_id", F.col(stratum_col).cast("string").alias("stratum"), "text"
    )
    labelled = with_signals(
        texts.join(broadcast_if_small(clean_labels(labels, label_col)), "doc_id")
    )
    signal_cols = sorted({name for pair in RULES.values() for name in pair})
    features = labelled.filter(~F.col("base_failed")).select(
        "stratum",
        (F.col("label") == 1).alias("is_good"),
        F.xxhash64("text").alias("content"),
        *signal_cols,
    )
    with scratch_tables(docs.sparkSession, "quality-rules") as materialize:
        examples = materialize(features.distinct())
        is_holdout = F.pmod("content", F.lit(100)) < guarantee.holdout_percent
        validated = _validate_cutoffs(
            examples.filter(is_holdout),
            materialize(_propose_cutoffs(examples.filter(~is_holdout))),
            guarantee,
        )
        factor = F.pow(2.0, F.col("loosening") / _STEPS_PER_DOUBLING)
        cutoffs = F.transform_values("proposed", lambda _, ratio: ratio * factor)
        return checkpointed(validated.withColumn("cutoffs", cutoffs))


def apply_rules(
    docs: DataFrame, calibration: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add the ``with_signals`` columns, the calibrated ``failed_rules``, and ``kept``, true if no rule failed.

    Null or empty text is rejected, long text is not truncated, and a ratio equal to its cutoff passes. Each row is
    evaluated on its own text and stratum, even if its id is null or duplicated. Output columns overwrite existing
    columns of the same name. Empty input returns an empty DataFrame.
    """
    join_key = unique_column_name(docs, "stratum")
    limits_col = unique_column_name(docs, "limits")
    lookup = calibration.select(
        F.col("stratum").alias(join_key),
        F.struct("proposed", "loosening").alias(limits_col),
    )
    signals = with_signals(
        join_lookup(
            docs.withColumn(join_key, F.col(stratum_col).cast("string")),
            lookup,
            [join_key],
        )
    )
    proposed = F.col(limits_col)["proposed"]
    max_steps = F.col(limits_col)["loosening"]
    failed = F.array_compact(
        F.array(
            *(
                F.when(_relaxation_steps(rule, proposed) > max_steps, rule)
                for rule in RULES
            )
        )
    )
    passes_all = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return (
        signals.withColumn("failed_rules", failed)
        .withColumn("kept", passes_all)
        .drop(join_key, limits_col)
    )
