"""Tests for each stage of the corpus pipeline. The texts and the email address in them are synthetic."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from cellmill.llm.frames import get_tokenizer_path
from cellmill.llm.queries import (
    LANGUAGE_MODEL_SETTING,
    PSEUDONYM_KEY_SETTING,
    load_or_fit_language_model,
)
from cellmill.operators.joins import create_small_table
from cellmill.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, generate_text, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture
def tables(spark, tmp_path, configure):
    configure({PSEUDONYM_KEY_SETTING: "made-up test key"})
    create_small_table(
        spark, [(1, generate_text(77, 30))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_remove_bad_data_and_preserve_clean_rows(spark, tables):
    clean_rows = [(n, generate_text(n, 3000), "xx") for n in range(4)] + [
        (None, generate_text(8, 50), None)
    ]
    pii_row = (10, generate_text(10, 40) + " jo.doe@example.org", "xx")
    contaminated_row = (11, f"{generate_text(11, 40)} {generate_text(77, 30)}", "xx")
    duplicate_rows = [
        clean_rows[0],
        (12, clean_rows[1][1].upper(), "xx"),
        (13, clean_rows[2][1] + " more", "xx"),
    ]
    no_word_rows = [(14, None, None), (15, "", "xx"), (16, "12 34 !", "xx")]
    docs = create_small_table(
        spark,
        [*clean_rows, pii_row, contaminated_row, *duplicate_rows, *no_word_rows],
        DOCUMENTS_SCHEMA,
    )
    docs = docs.withColumns(
        dict.fromkeys(
            ["score", "fingerprint", "contaminated", "findings", "row"], lit("own")
        )
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], tables)))
    (
        _,
        known_language_df,
        deduplicated_df,
        decontaminated_df,
        pseudonymized_df,
        tokenized_df,
    ) = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert known_language_df.count() == docs.count() - len(no_word_rows)
    assert values(deduplicated_df) == sort_rows(
        (*row, *["own"] * 5) for row in [*clean_rows, pii_row, contaminated_row]
    )
    assert values(decontaminated_df) == [
        row for row in values(deduplicated_df) if row[0] != 11
    ]
    ((doc_id, text, *_),) = set(values(pseudonymized_df)) - set(
        values(decontaminated_df)
    )
    assert doc_id == 10 and len(text) == len(pii_row[1]) and "jo.doe" not in text
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = [
        (doc_id, tokenizer.encode(text).ids)
        for doc_id, text in values(pseudonymized_df, "doc_id", "text")
    ]
    assert values(tokenized_df, "doc_id", "token_ids") == expected


def test_unlabeled_corpus_is_retained_and_can_be_filtered_by_saved_model(
    spark, tables, configure
):
    rows = [
        (1, generate_text(1, 80), None),
        (2, "совсем другой алфавит " * 9, None),
        (3, None, None),
    ]
    docs = create_small_table(spark, rows, DOCUMENTS_SCHEMA)
    with pytest.warns(UserWarning, match="No language was learned"):
        assert (
            values(corpus_pipeline.keep_known_languages(spark, docs, tables))
            == rows[:2]
        )

    labeled_df = create_small_table(
        spark, [(n, generate_text(n, 500), "xx") for n in range(4)], DOCUMENTS_SCHEMA
    )
    load_or_fit_language_model(labeled_df).save(spark, f"{tables}/model")
    configure({LANGUAGE_MODEL_SETTING: f"{tables}/model"})
    docs.write.parquet(f"{tables}/documents.parquet")
    assert values(corpus_pipeline.run(spark, tables), "doc_id") == [(1,)]


def test_downstream_stages_handle_edge_case_texts_in_isolation(spark, tables):
    docs = create_small_table(
        spark,
        [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)],
        DOCUMENTS_SCHEMA,
    )
    downstream_stages = corpus_pipeline.STAGES[1:]
    all_ids = set(range(len(EDGE_CASE_TEXTS)))
    ids_by_stage = {
        name: {row.doc_id for row in stage(spark, docs, tables).collect()}
        for name, stage in downstream_stages
    }
    # The first three texts have no words, so they count as duplicates of each other.
    assert ids_by_stage == dict.fromkeys(ids_by_stage, all_ids) | {
        "simhash_near_dedup": all_ids - {1, 2}
    }


def test_empty_corpus(spark, tables):
    create_small_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tables}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, tables).count() == 0
