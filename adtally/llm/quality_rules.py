"""Rule-based quality filtering with a statistical bound on the false rejection rate, using only Spark SQL built-ins.

Each rule has a grid of thresholds from lenient to strict, fixed before any label is seen, so all labelled documents
serve as a holdout. Following "Learn then Test" (Angelopoulos et al., 2021), each stratum runs a fixed-sequence test:
a step is certified if an exact binomial test bounds the combined false rejection rate of all rules at that step.
Testing stops at the first failure, so no correction is needed across steps; the error probability is split across
strata (Bonferroni). Each rule then uses the certified threshold that best separates good and bad documents. A more
lenient threshold can only reject fewer documents, so the guarantee holds for any choice of certified thresholds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.pinning import add_pushdown_barrier
from adtally.workspace import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Base rules, applied regardless of labels: minimum word count and maximum percentage of words in repeated windows.
MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_stutters",
)

# Threshold steps are numbered from 1 to this value. Step 0 disables a rule.
NUM_THRESHOLD_STEPS = 40


class QualityRule(NamedTuple):
    """Reject a document whose ``signal``, an SQL expression over :data:`COUNT_COLUMNS`, exceeds a threshold.

    Candidate thresholds decrease geometrically from ``lenient`` to ``strict``. A null signal never rejects a document.
    """

    name: str
    signal: str
    lenient: float
    strict: float

    def ladder(self) -> Column:
        """Return the array of candidate thresholds, starting at step 1."""
        thresholds = (
            self.lenient
            * (self.strict / self.lenient) ** (step / (NUM_THRESHOLD_STEPS - 1))
            for step in range(NUM_THRESHOLD_STEPS)
        )
        return F.expr(
            f"array({', '.join(f'{threshold!r}D' for threshold in thresholds)})"
        )

    def first_step(self) -> Column:
        """Return the first step that rejects the document, or ``NUM_THRESHOLD_STEPS + 1`` if none does."""
        return (
            NUM_THRESHOLD_STEPS
            + 1
            - F.size(
                F.filter(
                    self.ladder(), lambda threshold: F.expr(self.signal) > threshold
                )
            )
        )


DEFAULT_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.5, 0.02),
    QualityRule("stutter", "try_divide(n_stutters, n_words)", 0.6, 0.08),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 60.0, 6.0),
    QualityRule("short_words", "try_divide(n_words, word_chars)", 0.9, 0.25),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.9, 0.1),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.95, 0.25),
)


def compute_text_stats(docs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns``, the :data:`COUNT_COLUMNS` of the full ``text`` and ``base_failed`` for each row.

    Words are whitespace-delimited, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line, ``n_stutters`` words equal to the previous word, and ``n_repeat_words`` the words in any repeated
    five-word window. Null or empty text has counts of 0 and therefore fails the base rules.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    df = docs.select(F.struct(*keep_columns).alias("kept_columns"), text.alias("text"))
    df = add_pushdown_barrier(
        df.withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)),
        "words",
    )
    df = add_pushdown_barrier(
        df.withColumn("hashes", F.expr("transform(words, word -> xxhash64(word))")),
        "hashes",
    )
    df = df.withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), F.col("hashes")),
        "n_lines": F.size("lines"),
        "n_digits": F.regexp_count("text", F.lit("[0-9]")),
        "n_stutters": F.expr(
            "size(filter(hashes, (hash, at) -> hash = get(hashes, at - 1)))"
        ),
    }
    stats = df.select(
        "kept_columns.*",
        *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return stats.withColumn("base_failed", F.expr(base_failed_sql))


def calibrate_thresholds(
    stats: DataFrame,
    labels: DataFrame,
    stratum: str,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
) -> DataFrame:
    """Calibrate thresholds on all labelled documents for each value of the ``stratum`` column, including null.

    With probability ``1 - error_probability``, simultaneously across all strata, the rules reject at most a fraction
    ``max_false_rejection`` of the good documents that pass the base rules. This assumes the labelled documents are
    an independent sample. ``labels`` has ``doc_id`` and ``label`` (1 for good). Null labels and ids are ignored,
    duplicate rows count once, and a document with conflicting labels is treated as good.

    Returns ``stratum``, its good document count ``n_good``, the last ``certified_step`` with its ``p_value``, and
    ``cutoffs``, a struct with one threshold per rule. A threshold is null if the rule rejects no more bad documents
    than good ones, or if the stratum has too few labels.
    """
    doc_labels = (
        labels.where("label IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("label") == 1).alias("good"))
    )
    steps = F.array(*(rule.first_step() for rule in rules)).alias("steps")
    holdout = stats.where("NOT base_failed").select(
        "doc_id", F.col(stratum).alias("stratum"), steps
    )
    # The "ladder" column holds the rule index; index 0 represents all rules combined.
    steps_by_rule = F.posexplode(F.array_prepend("steps", F.array_min("steps"))).alias(
        "ladder", "step"
    )
    step_counts = (
        holdout.distinct()
        .join(doc_labels, "doc_id")
        .select("stratum", "good", steps_by_rule)
        .groupBy("stratum", "ladder", "step")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .groupBy("stratum")
        .agg(F.collect_list(F.struct("ladder", "step", "good", "bad")).alias("tallies"))
    )
    step_counts = stored(step_counts)
    alpha = error_probability / max(1, step_counts.count())

    n_good = F.col("n_good")
    p_values = F.transform(
        _count_rejections(0, "good"),
        lambda n_rejected: binomial_tail(n_rejected, n_good, max_false_rejection),
    )
    tested = (
        step_counts.withColumn(
            "n_good", _total(0, "good", F.lit(NUM_THRESHOLD_STEPS + 1))
        )
        .withColumn("p_values", p_values)
        .withColumn(
            "certified_step",
            F.size(F.filter("p_values", lambda p_value: p_value <= alpha)),
        )
    )
    thresholds = [
        F.get(rule.ladder(), _select_best_step(rule_index) - 1).alias(rule.name)
        for rule_index, rule in enumerate(rules, 1)
    ]
    p_value = F.get("p_values", F.col("certified_step") - 1).alias("p_value")
    return stored(
        tested.select(
            "stratum",
            "n_good",
            "certified_step",
            p_value,
            F.struct(*thresholds).alias("cutoffs"),
        )
    )


def apply_quality_rules(
    stats: DataFrame,
    calibration: DataFrame,
    stratum: str,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to each row. In a stratum without thresholds, only the base rules apply."""
    thresholds = calibration.select(
        F.col("stratum").alias("calibrated_stratum"), "cutoffs"
    )
    failed_rules = (
        F.when(F.expr(rule.signal) > F.col("cutoffs")[rule.name], rule.name)
        for rule in rules
    )
    return (
        stats.join(
            thresholds, F.col(stratum).eqNullSafe(F.col("calibrated_stratum")), "left"
        )
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop(*thresholds.columns)
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    **calibration_kwargs: float,
) -> DataFrame:
    """Return the rows that pass the calibrated quality rules, preserving all input columns regardless of their names."""
    row_key = F.struct("doc_id", F.xxhash64("text", stratum)).alias("row")
    keyed_docs = docs.select("doc_id", "text", F.col(stratum).alias("stratum"), row_key)
    stats = stored(compute_text_stats(keyed_docs, "doc_id", "stratum", "row"))
    results = apply_quality_rules(
        stats,
        calibrate_thresholds(stats, labels, "stratum", **calibration_kwargs),
        "stratum",
    )
    rejected_keys = stored(results.where("NOT kept").select("row").distinct())
    return (
        docs.select(row_key, F.struct("*").alias("document"))
        .join(rejected_keys, "row", "left_anti")
        .select("document.*")
    )


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Return the binomial CDF at ``successes``, or 1 at or above the mean, where the test cannot be significant.

    The result is at most alpha exactly when the Clopper-Pearson upper bound at level alpha is at most ``rate``. The sum
    omits only terms that are negligible in double precision, so its cost grows with the square root of ``successes``.
    """
    failures = trials - successes
    log_binomial_coeff = (
        _log_factorial(trials) - _log_factorial(successes) - _log_factorial(failures)
    )
    last_term = F.exp(
        log_binomial_coeff + successes * math.log(rate) + failures * math.log1p(-rate)
    )
    counts = F.sequence(
        F.greatest(F.lit(0), successes - 50 - F.ceil(12 * F.sqrt(successes))), successes
    )
    tail_ratio = F.aggregate(
        counts,
        F.lit(1.0),
        lambda acc, k: 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    return F.when(successes < trials * rate, last_term * tail_ratio).otherwise(1.0)


def _log_factorial(number: Column) -> Column:
    """Compute ``log(number!)`` exactly up to 20, and with Stirling's series (error below 1e-12) above that."""
    n = number.cast("double")
    series = (
        (n + 0.5) * F.log(n)
        - n
        + math.log(2 * math.pi) / 2
        + n**-1 / 12
        - n**-3 / 360
        + n**-5 / 1260
    )
    return F.when(number <= 20, F.log(F.factorial(number))).otherwise(series)


def _total(rule_index: int, label: str, step: Column) -> Column:
    """Count a stratum's documents with the given label ("good" or "bad") that a rule rejects at ``step``."""
    entries = F.filter(
        "tallies",
        lambda entry: (entry["ladder"] == rule_index) & (entry["step"] <= step),
    )
    return F.aggregate(
        entries, F.lit(0).cast("long"), lambda acc, entry: acc + entry[label]
    )


def _count_rejections(rule_index: int, label: str) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(NUM_THRESHOLD_STEPS)),
        lambda step: _total(rule_index, label, step),
    )


def _select_best_step(rule_index: int) -> Column:
    """Return the certified step that maximizes bad minus good rejections, taking the middle step on ties."""
    gains = F.zip_with(
        _count_rejections(rule_index, "bad"),
        _count_rejections(rule_index, "good"),
        lambda bad, good: bad - good,
    )

    def select_median_best_step(certified_gains: Column) -> Column:
        best_steps = F.transform(
            certified_gains,
            lambda gain, i: F.when(
                (gain > 0) & (gain == F.array_max(certified_gains)), i + 1
            ),
        )
        return _let(
            F.array_compact(best_steps),
            lambda steps: F.get(steps, F.floor(F.size(steps) / 2)),
        )

    return _let(F.slice(gains, 1, F.col("certified_step")), select_median_best_step)


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words in repeated windows. Candidates are found by hash, then compared by text to rule out collisions."""

    def pack_hash_and_start(start: Column) -> Column:
        window_hash = F.hash(
            *(hashes[start + offset] for offset in range(WINDOW_WORDS))
        )
        return F.shiftleft(window_hash.cast("long"), 32) + start

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(sorted_starts: Column) -> Column:
        new_word_counts = F.transform(
            sorted_starts,
            lambda start, i: F.least(
                F.lit(WINDOW_WORDS), start - F.get(sorted_starts, i - 1)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    candidates = _find_duplicates(
        F.transform(starts, pack_hash_and_start),
        lambda packed: F.shiftright(packed, 32),
    )
    repeated = _find_duplicates(
        F.transform(candidates, unpack_window), lambda window: window["text"]
    )
    return F.when(
        F.size(words) > WINDOW_WORDS,
        _let(F.sort_array(repeated["start"]), count_covered_words),
    ).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. Sorting the items must also order them by ``key``."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _let(F.sort_array(items), filter_duplicates)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]
