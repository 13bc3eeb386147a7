"""Document quality rules, with results stored as a failure bitmask.

Texts are scanned once to compute metrics and evaluate all rules. The resulting table stores the
metrics and one bit per failed rule. Any policy version, and any ablation that removes one of a
policy's rules, can then be evaluated from the bitmask alone.

Everything here is a Spark SQL expression. Metrics are computed per row, so they need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_count,
    bit_get,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cellmill.llm.frames import let

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_REPEAT_WINDOW_WORDS = 5

# Failure condition for each rule. A rule's position is its bit in stored bitmasks, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
}


def rule_mask(rule_names: Iterable[str]) -> int:
    """Return the bitmask for the given rules."""
    return sum(1 << list(RULES).index(name) for name in set(rule_names))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a document that fails no hard (`fatal`) rules and at most `tolerance` soft (`doubtful`) rules."""

    version: int
    fatal: tuple[str, ...]
    doubtful: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        n_soft_failures = bit_count(failures.bitwiseAND(rule_mask(self.doubtful)))
        return (failures.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_soft_failures <= self.tolerance
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_passages"))
PROSE_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "mostly_capitals"),
    doubtful=("few_letters", "duplicate_lines", "short_words", "long_words"),
    tolerance=1,
)
POLICIES = (BASE_POLICY, PROSE_POLICY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return one row per input row with `doc_id`, the quality metrics, and `failures`, the bitmask of failed rules.

    Words are split on ASCII whitespace. The metrics are:
    - `n_words` and `word_chars`: the number of words and of characters in them;
    - `n_symbols` (any of #*$%&|<>), `n_letters` and `n_capitals`;
    - `n_lines` and `n_dup_lines`: the number of non-blank lines and of those that duplicate an earlier line;
    - `n_repeat_words`: the number of words covered by 5-grams that occur more than once in the text.

    Null text is treated as empty: all metrics are 0 and it fails `too_few_words`. Ids may be null or duplicated.
    Other columns are ignored, and empty input produces empty output.
    """
    text, words = col("text"), col("words")
    text_or_empty = coalesce("text", lit(""))
    # Each `inline` generator evaluates its struct once per row, however often later expressions use its columns.
    text_and_words = struct(
        text_or_empty.alias("text"),
        regexp_extract_all(text_or_empty, lit(f"{_WORD_CHAR_PATTERN}+"), 0).alias(
            "words"
        ),
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_letters": length(text) - regexp_count(text, lit(r"\P{L}")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    metrics_struct = struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    failures = sum(
        expr(condition).cast("long") * rule_mask([name])
        for name, condition in RULES.items()
    )
    tokenized = docs.select("doc_id", inline(array(text_and_words)))
    return tokenized.select("doc_id", inline(array(metrics_struct))).withColumn(
        "failures", failures
    )


def apply_policy(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add or overwrite `kept`, `policy_version` and `failed_rules`, the rule names decoded from the bitmask."""
    failed_rules = F.filter(
        lit(list(RULES)), lambda _, bit: bit_get("failures", bit) == 1
    )
    return metrics.withColumns(
        {
            "kept": policy.keeps(col("failures")),
            "policy_version": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Per policy version and rule, count the failing documents, and the documents and words only that rule removes.

    The input is pre-aggregated by failure bitmask, so policies are evaluated once per distinct bitmask. Empty
    input produces empty output.
    """
    counts_by_mask = metrics.groupBy("failures").agg(
        count("*").alias("n"), F.sum("n_words").alias("words")
    )
    failures = col("failures")
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (failures.bitwiseAND(rule_mask([rule])) != 0).alias("failed"),
            policy.keeps(failures).alias("kept"),
            (
                ~policy.keeps(failures)
                & policy.keeps(failures.bitwiseAND(~rule_mask([rule])))
            ).alias("regained"),
        )
        for policy in policies
        for rule in RULES
    ]

    def sum_if(flag_col: str, value_col: str) -> Column:
        return F.sum(col(flag_col).cast("long") * col(value_col))

    return (
        counts_by_mask.select("n", "words", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum("n").alias("n_documents"),
            sum_if("kept", "n").alias("n_kept"),
            sum_if("failed", "n").alias("n_failed"),
            sum_if("regained", "n").alias("n_regained"),
            sum_if("regained", "words").alias("words_regained"),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting the n-grams and comparing neighbors."""
    n_ngrams = size(words) - (_REPEAT_WINDOW_WORDS - 1)

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry["window"] == get(sorted_entries, i - 1)["window"]) | (
                entry["window"] == get(sorted_entries, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(
                start - get(starts, i - 1), lit(_REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(ngrams)) < n_ngrams
        return when(
            has_duplicates,
            let(let(sort_array(entries), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    ngram_starts = sequence(lit(1), n_ngrams)
    ngrams = transform(
        ngram_starts,
        lambda start: concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW_WORDS)),
    )
    return when(n_ngrams > 1, let(ngrams, count_from_ngrams)).otherwise(0)
