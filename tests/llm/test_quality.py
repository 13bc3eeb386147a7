"""Check quality metrics against a pure-Python reference, and filter policies against hand-computed results."""

import re
import unicodedata
from collections import Counter

from pyspark.sql.functions import lit

from cellmill.llm import queries
from cellmill.llm.quality import (
    BASE_POLICY,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    rule_mask,
)
from cellmill.operators.joins import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    sort_rows,
    generate_text,
    values,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(
            unicodedata.category(character) == "Lu" for character in text
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for n in range(5)
            }
        ),
    }


def test_metrics_match_reference_on_edge_cases(spark):
    repetitive_texts = [
        "a a a a a",
        "a a a a a a",
        "x\n\nx\n \n \nx\r\nx",
        *(generate_text(n, 150, "a") for n in range(8)),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *repetitive_texts,
        generate_text(1, 60_000) + " " + generate_text(1, 7),
    ]
    docs = create_documents(spark, [(None, text) for text in texts]).withColumns(
        {"words": lit(1), "n_words": lit(2)}
    )
    assert values(
        compute_quality_metrics(docs), *reference_quality_metrics("")
    ) == sort_rows(tuple(reference_quality_metrics(text).values()) for text in texts)


def test_low_quality_texts_fail_expected_rules(spark):
    # The low-quality texts are synthetic: clean text that is deliberately corrupted.
    clean = generate_text(1, 100)
    texts = [
        clean,
        generate_text(1, 9),
        f"{clean} {generate_text(1, 12)}",
        clean.replace(" ", "## "),
        clean.upper(),
        None,
    ]
    failed_rules = [
        [],
        ["too_few_words"],
        ["repeated_passages"],
        ["many_symbols"],
        ["mostly_capitals"],
        ["too_few_words"],
    ]
    result_df = apply_policy(
        compute_quality_metrics(create_documents(spark, enumerate(texts)))
    )
    assert values(result_df, "doc_id", "failed_rules", "kept") == [
        (n, rules, not rules) for n, rules in enumerate(failed_rules)
    ]


def test_policies_and_ablations_use_failure_bitmask_without_text(spark):
    failed_rules = [
        [],
        ["long_words"],
        ["long_words", "few_letters"],
        ["many_symbols"],
        ["many_symbols", "too_few_words"],
    ]
    rows = [(n, 10**n, rule_mask(rules)) for n, rules in enumerate(failed_rules)]
    metrics_df = create_small_table(
        spark, rows, "doc_id long, n_words long, failures long"
    )
    assert values(apply_policy(metrics_df).where("kept"), "doc_id") == [(0,), (1,)]
    assert apply_policy(metrics_df, BASE_POLICY).where("kept").count() == 4
    ablations = {row[:2]: row[2:] for row in values(compute_rule_ablations(metrics_df))}
    assert ablations[2, "many_symbols"] == (5, 2, 2, 1, 1000)
    assert ablations[2, "long_words"] == (5, 2, 2, 1, 100)
    assert ablations[2, "too_few_words"] == (5, 2, 1, 0, 0)
    assert ablations[1, "too_few_words"] == (5, 4, 1, 1, 10_000)


def test_each_soft_rule_can_fail_independently(spark, tmp_path):
    texts_by_rule = {
        "few_letters": " ".join(f"a{n:04}" for n in range(20)),
        "duplicate_lines": "".join(
            f"{generate_text(n, 9)}\nread more\n" for n in range(6)
        ),
        "short_words": " ".join("abcdefghijklmnop"),
        "long_words": " ".join(letter * 13 for letter in "abcdefghijkl"),
    }
    create_documents(spark, enumerate(texts_by_rule.values())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert values(
        queries.quality_verdicts(spark, str(tmp_path)), "doc_id", "failed_rules"
    ) == [(doc_id, [rule]) for doc_id, rule in enumerate(texts_by_rule)]
    n_failing = {
        row[1]: row[4]
        for row in queries.quality_ablations(spark, str(tmp_path)).collect()
        if row[4]
    }
    assert n_failing == dict.fromkeys(texts_by_rule, 1)


def test_empty_table(spark):
    metrics_df = compute_quality_metrics(create_documents(spark, []))
    assert (
        apply_policy(metrics_df).count()
        == compute_rule_ablations(metrics_df).count()
        == 0
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, small_data, capsys):
    compute_quality_metrics(
        queries.read_table(spark, small_data, "documents")
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_query_matches_brute_force(spark, small_data):
    texts = dict(
        values(queries.read_table(spark, small_data, "documents"), "doc_id", "text")
    )
    rows = queries.quality_verdicts(spark, small_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert all(
            row[name] == value
            for name, value in reference_quality_metrics(texts[row.doc_id]).items()
            if name in row
        )
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
