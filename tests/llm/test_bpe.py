"""Test BPE encoding and decoding against the `tokenizers` library."""

import hashlib
import random
import string
import struct

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cellmill.llm import queries
from cellmill.llm.bpe import (
    BytePairCodec,
    MergeTable,
    decode_documents,
    encode_documents,
)
from cellmill.llm.frames import get_tokenizer_path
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


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(path):
    return BytePairCodec(path)


@pytest.fixture(scope="module")
def by_library(path):
    tokenizer = Tokenizer.from_file(path)

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip


def assert_matches_library(codec, by_library, texts):
    ids = codec.encode_batch(pa.array(texts, pa.string()))
    assert list(zip(ids.to_pylist(), codec.decode_batch(ids).to_pylist())) == list(
        map(by_library, texts)
    )


@given(st.lists(st.text() | st.text("aeéS's!1 \ńΣ"), min_size=1, max_size=5))
def test_arbitrary_texts_match_library(codec, by_library, texts):
    assert_matches_library(codec, by_library, texts)


def test_every_latin_character_in_context(codec, by_library):
    assert_matches_library(
        codec,
        by_library,
        [
            "a{0}b {0}{0}! '{0} {0} 1{0}".format(chr(code_point))
            for code_point in range(0x400)
        ],
    )


@pytest.mark.parametrize(
    "parts",
    [
        ["a", "aa", "a" * 333, "o" * 90, "ha" * 70, "n", "the"],
        ["-" * 700, "=" * 99, *"-.!"],
    ],
)
def test_long_words_with_repeated_symbols(codec, by_library, parts):
    rng = random.Random(0)
    assert_matches_library(
        codec, by_library, ["".join(rng.choices(parts, k=n)) for n in range(1, 120)]
    )


def test_merge_rounds_grow_slowly_with_word_length(codec, by_library, monkeypatch):
    original_ranks_at = MergeTable._ranks_at
    round_counts = []

    def spy_ranks_at(*args):
        round_counts[-1] += 1
        return original_ranks_at(*args)

    monkeypatch.setattr(MergeTable, "_ranks_at", spy_ranks_at)
    for word_length in (2_000, 100_000):
        round_counts.append(0)
        assert_matches_library(
            codec,
            by_library,
            ["".join(random.Random(1).choices(string.ascii_lowercase, k=word_length))],
        )
    assert round_counts[1] < 1.5 * round_counts[0]


def test_edge_case_rows_and_column_name_collisions(spark, codec, by_library):
    rows = [
        (None, text)
        for text in [
            *EDGE_CASE_TEXTS * 2,
            generate_text(1, 30_000),
            generate_text(2, 3000).replace(" ", ""),
        ]
    ]
    docs_df = create_documents(spark, rows).withColumn("token_ids", lit("old"))
    result_df = decode_documents(encode_documents(docs_df, codec), codec)
    assert values(result_df) == sort_rows((*row, *by_library(row[1])) for row in rows)
    assert encode_documents(create_documents(spark, []), codec).count() == 0


@given(
    st.lists(
        st.sampled_from(
            [*" \n\r\x85\xa0\u2003é語!", "  ", "'s", "The", "12", "<|endoftext|>"]
        )
    )
)
def test_whitespace_around_words_and_special_tokens(codec, by_library, parts):
    assert_matches_library(
        codec, by_library, ["".join(parts), "", "".join(parts[::-1])]
    )


@pytest.mark.parametrize("path", [BYTES], indirect=True)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_byte_level_round_trip_is_lossless(codec, texts):
    assert codec.decode_batch(codec.encode_batch(pa.array(texts))).to_pylist() == texts


def test_decoding_partial_utf8_sequences_matches_library(codec, path):
    tokenizer = Tokenizer.from_file(path)
    ids = tokenizer.encode("語言 🧬 é", add_special_tokens=False).ids
    id_slices = [
        ids[start:stop] for stop in range(len(ids) + 1) for start in range(stop)
    ]
    assert codec.decode_batch(pa.array(id_slices)).to_pylist() == [
        tokenizer.decode(id_slice) for id_slice in id_slices
    ]


@pytest.mark.parametrize("path", [WORDS], indirect=True)
def test_decoding_skips_invalid_token_ids(codec):
    assert codec.decode_batch(
        pa.array([[0, -5, None, 10**6, 1], None, []])
    ).to_pylist() == ['! "', "", ""]


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="supported"):
        BytePairCodec(with_prefix_space(get_tokenizer_path(BYTES), tmp_path))
    with pytest.raises(ValueError, match="batched"):
        MergeTable.of(["ab c", "a b"], {"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4})


@pytest.mark.parametrize("path", [WORDS], indirect=True)
def test_query_digests_match_library(spark, small_data, by_library):
    expected = []
    for doc_id, text in values(
        queries.read_table(spark, small_data, "documents"), "doc_id", "text"
    ):
        ids, decoded = by_library(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), decoded.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert values(queries.encoded_documents(spark, small_data)) == sort_rows(expected)
