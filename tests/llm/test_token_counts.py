"""Tests that token counts match the tokenizer libraries and that the cache encodes each distinct text only once."""

import functools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, sha2, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellmill.llm import queries
from cellmill.llm.frames import get_tokenizer_path
from cellmill.llm.token_counts import TokenCountCache, TokenCounter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    sort_rows,
    generate_text,
    values,
    with_prefix_space,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


@functools.cache
def counter(name):
    return TokenCounter(get_tokenizer_path(name))


@functools.cache
def library_count(name):
    if name == PIECES:
        model = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from([*" \n\xa0é!", "  ", "'s", "the", "12", "<|endoftext|>"])
        | st.text(max_size=3)
    )
)
def test_splitting_on_spaces_preserves_token_counts(parts):
    texts = ["".join(parts), "", "".join(parts[::-1])]
    assert counter(BYTES).count_batch(pa.array(texts)).to_pylist() == list(
        map(library_count(BYTES), texts)
    )


def test_tokenizer_with_custom_options_falls_back_to_library(tmp_path):
    path = with_prefix_space(get_tokenizer_path(BYTES), tmp_path)
    texts = ["tokenizers", "", generate_text(1, 200)]
    tokenizer = Tokenizer.from_file(path)
    assert TokenCounter(path).count_batch(pa.array(texts)).to_pylist() == [
        len(tokenizer.encode(t)) for t in texts
    ]


def test_shared_cache_directory_isolates_counts_per_tokenizer(spark, tmp_path):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS * 2, generate_text(1, 30_000)]]
    docs = create_documents(spark, rows).withColumns(
        {"digest": lit("own"), "n_tokens": lit("old")}
    )
    for name in (BYTES, WORDS, PIECES):
        counts_df = TokenCountCache(spark, str(tmp_path), counter(name)).count_tokens(
            docs
        )
        assert values(counts_df) == sort_rows(
            (*row, "own", library_count(name)(row[1])) for row in rows
        )


@pytest.mark.parametrize(("name", "n_new"), [(BYTES, 2), (WORDS, 1)])
def test_only_distinct_cache_misses_are_encoded(
    spark, tmp_path, without_broadcasts, name, n_new
):
    cache = TokenCountCache(spark, str(tmp_path), counter(name))
    initial_rows = [(1, "one two"), (2, "one two"), (3, None), (4, "")]
    assert cache.update(create_documents(spark, initial_rows)) == 2
    assert cache.update(create_documents(spark, initial_rows)) == 0
    assert (
        cache.update(
            create_documents(spark, [*initial_rows, (5, "one \n two"), (6, "three")])
        )
        == n_new
    )
    assert cache.stored().count() == 2 + n_new


def test_uses_cached_counts_despite_duplicate_entries(spark, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path), counter(BYTES))
    docs = create_documents(spark, [(1, "text")])
    for _ in range(2):
        cache_entry_df = docs.select(
            unhex(sha2("text", 256)).alias("digest"),
            lit(99).cast("long").alias("n_tokens"),
        )
        cache_entry_df.write.mode("append").parquet(cache.folder)
    assert values(cache.count_tokens(docs)) == [(1, "text", 99)]


def test_empty_table(spark, tmp_path):
    assert (
        TokenCountCache(spark, str(tmp_path), counter(BYTES))
        .count_tokens(create_documents(spark, []))
        .count()
        == 0
    )


def test_query_matches_tokenizer_library(spark, small_data):
    rows = values(queries.read_table(spark, small_data, "documents"), "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), library_count(BYTES)(text))
        for doc_id, text in rows
    ]
    assert values(queries.token_counts(spark, small_data)) == sort_rows(
        (*row, row[2] > 1024) for row in counts
    )
