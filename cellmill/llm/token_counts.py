"""Token counts computed once per distinct text and tokenizer, and cached across runs.

The cache is an append-only Parquet table of (digest, n_tokens), partitioned by tokenizer version.
Each digest determines its count, so retried or concurrent appends only add exact duplicates.
"""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    unhex,
)

from cellmill.llm.batches import batch_udf, slice_by_size, get_sizes
from cellmill.llm.bpe import BytePairCodec, UnsupportedTokenizerError
from cellmill.llm.frames import skew_aware_lookup, split_by_bloom_filter
from cellmill.operators import joins
from cellmill.operators.joins import broadcast_if_small, create_small_table
from cellmill.sources import filesystem
from cellmill.workspace import materialize, short_lived

_CACHE_SCHEMA = "digest binary, n_tokens long"
_TEXT_BYTES, _ENCODED_BYTES = 2**24, 2**16


def _load_codec_if_supported(path: str) -> BytePairCodec | None:
    try:
        return BytePairCodec(path)
    except UnsupportedTokenizerError:
        return None


class TokenCounter:
    """Counts tokens for a `tokenizers` (.json) or SentencePiece (.model) file, matching that library's output.

    No BOS, EOS or padding tokens are added, and truncation is disabled. `version` is a digest of the
    file contents and the library version.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self._is_pieces = path.endswith(".model")
        library = sentencepiece if self._is_pieces else tokenizers
        self.version = hashlib.sha256(
            library.__version__.encode() + b"\0" + self._content
        ).hexdigest()

        config = {} if self._is_pieces else json.loads(self._content)
        normalizer = config.get("normalizer") or {}
        added_tokens_whitespace_safe = all(
            token["content"].split() == [token["content"]] and not token["rstrip"]
            for token in config.get("added_tokens", [])
        )
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        steps = [
            step
            for step in normalizer.get("normalizers", [normalizer])
            if step != {"type": "NFC"}
        ]
        self._collapses_spaces = added_tokens_whitespace_safe and steps[:1] == [
            collapse_whitespace
        ]
        self._codec = None if self._is_pieces else _load_codec_if_supported(path)
        self._library = None

    def normalized(self, text_col: str) -> Column:
        """Normalize text without changing its token count.

        Nulls become empty strings, and whitespace is collapsed if the tokenizer would collapse it anyway.
        """
        valid_text = make_valid_utf8(coalesce(text_col, lit("")))
        return (
            regexp_replace(valid_text, r"[\x20\x09-\x0D]+", " ")
            if self._collapses_spaces
            else valid_text
        )

    def count_batch(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in a batch of non-null texts. Runs within a task.

        The batched BPE codec gives the same counts as the library but is faster, so it is used where supported.
        """
        if self._codec:
            return self._codec.count_batch(texts)
        counts = np.zeros(len(texts), np.int64)
        for rows in slice_by_size(get_sizes(texts), _ENCODED_BYTES):
            counts[rows] = [
                len(tokens)
                for tokens in self._encode(
                    list(texts[rows].to_numpy(zero_copy_only=False))
                )
            ]
        return pa.array(counts)

    def _encode(self, texts: list[str]) -> list:
        if self._is_pieces:
            self._library = self._library or sentencepiece.SentencePieceProcessor(
                model_proto=self._content
            )
            return self._library.encode(texts, num_threads=1)
        if self._library is None:
            self._library = tokenizers.Tokenizer.from_buffer(self._content)
            self._library.no_truncation()
            self._library.no_padding()
        return [self._library.encode(text, add_special_tokens=False) for text in texts]


class TokenCountCache:
    """A token count cache for one tokenizer, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str, counter: TokenCounter):
        self.spark, self.counter = spark, counter
        self.folder = f"{path}/tokenizer={counter.version}"

    def stored(self) -> DataFrame:
        """Return all rows appended to the cache so far."""
        if not filesystem.find(self.spark, self.folder, "*.parquet"):
            return create_small_table(self.spark, [], _CACHE_SCHEMA)
        return self.spark.read.schema(_CACHE_SCHEMA).parquet(self.folder)

    def update(self, docs: DataFrame) -> int:
        """Tokenize the distinct uncached texts, append their counts, and return the number of cache misses."""
        return self._append_misses(docs, self._wanted(docs))

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Update the cache and add `n_tokens` from it. Null text is treated as empty, and IDs are ignored.

        Duplicate rows get the same count, empty input gives empty output, and any existing `n_tokens` is replaced.
        """
        digests = self._wanted(docs)
        self._append_misses(docs, digests)
        counts = digests.join(self._hits(digests), "digest").selectExpr(
            "digest AS key", "n_tokens AS value", "n_rows"
        )
        return skew_aware_lookup(docs, self._digest(), materialize(counts), "n_tokens")

    def _wanted(self, docs: DataFrame) -> DataFrame:
        """Return each distinct `digest` with its row count."""
        return materialize(
            docs.groupBy(self._digest().alias("digest")).agg(count("*").alias("n_rows"))
        )

    def _hits(self, digests: DataFrame) -> DataFrame:
        """Return the deduplicated cache hits for `digests`. Small batches are broadcast to avoid shuffling the cache."""
        return (
            self.stored()
            .join(broadcast_if_small(digests.select("digest")), "digest", "left_semi")
            .distinct()
        )

    def _append_misses(self, docs: DataFrame, digests: DataFrame) -> int:
        texts = docs.select(
            self._digest().alias("digest"),
            self.counter.normalized("text").alias("text"),
        )
        with short_lived(
            digests.select("digest").join(self._hits(digests), "digest", "left_anti")
        ) as misses:
            n_misses = misses.count()
            if n_misses > joins.BROADCAST_LIMIT:
                texts, _ = split_by_bloom_filter(
                    texts, col("digest"), misses.toDF("key")
                )
            if n_misses:
                # Spark pushes a broadcast semi join below the shuffle, so very little text is shuffled on a warm cache.
                uncached = texts.dropDuplicates(["digest"]).join(
                    broadcast_if_small(misses, n_misses), "digest", "left_semi"
                )
                count_udf = batch_udf(self.counter.count_batch, "long", _TEXT_BYTES)
                uncached.select(
                    "digest", count_udf("text").alias("n_tokens")
                ).write.mode("append").parquet(self.folder)
        return n_misses

    def _digest(self) -> Column:
        return unhex(sha2(self.counter.normalized("text"), 256))
