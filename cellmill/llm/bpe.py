"""Vectorized byte-pair encoding (BPE) and decoding.

The symbols of all distinct words in a batch are stored in one flat array. In each round, every word merges
all occurrences of its lowest-ranked pair; ranks are found by binary search over sorted pair keys.
Fully merged words are dropped from the array. In a very long word, a pair also merges if no pair within
the maximum token length has a lower rank, so the number of rounds barely grows with word length.

Two kinds of byte-level `tokenizers` files are supported, and the token ids match that library's: tokenizers
that lowercase, drop whitespace and add an end-of-word suffix, and lossless ones, in which a word keeps its
leading space. During encoding, the library is only used to pre-tokenize text outside the Latin script, because
its Unicode tables are part of the format.
"""

from __future__ import annotations

import json
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from cellmill.llm.batches import (
    WordBatch,
    batch_udf,
    slice_by_size,
    flatten_text_bytes,
    to_list_array,
    sizes_to_offsets,
    get_sizes,
    split_words,
)

# The pre-tokenizer regex of lossless tokenizers, then the regex and normalizers of end-of-word-suffix tokenizers.
_LOSSLESS_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_NO_MERGE = np.iinfo(np.int32).max
_MERGE_BYTES = 2**17


def _build_byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(byte)) if byte in unprintable else chr(byte)
        for byte in range(256)
    ]


def _concat_selected_lists(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Take `lists` at `indices` and concatenate the results within each range of `offsets`."""
    selected = lists.take(indices)
    return to_list_array(selected.offsets.to_numpy()[offsets], selected.values)


def _split_before_whitespace(texts: pa.Array) -> WordBatch:
    """Split texts where a space or line feed follows a visible 1- or 2-byte character. This never splits a word."""
    data, text_offsets = flatten_text_bytes(texts)
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    ends_visible_char[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & ends_visible_char[
        :-1
    ]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return WordBatch.cut(
        data, chunk_offsets, np.searchsorted(chunk_offsets, text_offsets)
    )


def _split_trailing_punctuation(chunks: pa.StringArray) -> pa.ListArray:
    """Split each chunk into its letters and any trailing ASCII punctuation."""
    data, offsets = flatten_text_bytes(chunks)
    word_ends = offsets[:-1] + get_sizes(pc.ascii_rtrim(chunks, string.punctuation))
    word_offsets = np.sort(
        np.append(offsets, word_ends[word_ends < offsets[1:]])
    ).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return to_list_array(np.searchsorted(word_offsets, offsets), words)


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules. `keys` is sorted; the pair `keys[n]` has rank `ranks[n]` and merges into `results[rank]`.

    `reach` is an upper bound on the number of symbols in a token.
    """

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    reach: int

    @classmethod
    def of(cls, merges: list[list[str] | str], vocab: dict[str, int]) -> MergeTable:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        left, right, results = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        rank_by_token = np.full(max(vocab.values()) + 1, -1)
        rank_by_token[results] = ranks = np.arange(len(pairs), dtype=np.int32)
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise UnsupportedTokenizerError(
                "A merge comes before one that makes its parts, so merges cannot be batched."
            )
        order = np.argsort(keys := left << 32 | right)
        return cls(keys[order], ranks[order], results, max(map(len, vocab)))

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        indices = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], _NO_MERGE)

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return the minimum rank in a window of at least `reach` positions on either side of each position.

        A pair with that rank is safe to merge: any token consuming one of its symbols first would need a lower rank.
        """
        block_mins = np.pad(
            np.minimum.reduceat(ranks, np.arange(0, len(ranks), self.reach)), 1, "edge"
        )
        return np.repeat(
            np.minimum.reduce([block_mins[:-2], block_mins[1:-1], block_mins[2:]]),
            self.reach,
        )[: len(ranks)]

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply merges to each word, `symbols[offsets[i]:offsets[i + 1]]`, until no mergeable pair remains."""
        symbols = np.insert(symbols.astype(np.int64), offsets[1:], -1)
        tokens = symbols.astype(np.int32)
        token_indices = np.arange(len(symbols))
        ranks = self._ranks_at(symbols, token_indices)
        while symbols.size:
            word_sizes = np.diff(np.flatnonzero(symbols < 0), prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, sizes_to_offsets(word_sizes)[:-1]),
                word_sizes,
            )
            is_active = min_ranks < _NO_MERGE
            if word_sizes.max() > 4 * self.reach:
                min_ranks = np.minimum(
                    np.maximum(min_ranks, self._lowest_nearby(ranks)), _NO_MERGE - 1
                )
            to_merge = np.flatnonzero(is_active & (ranks == min_ranks))
            # In a run of equal symbols, merge every other pair from the left, and only once the first pair can merge.
            run_starts = np.maximum.accumulate(
                to_merge * (np.diff(to_merge, prepend=-2) > 1)
            )
            to_merge = to_merge[
                ((to_merge - run_starts) % 2 == 0)
                & (ranks[run_starts - 1] != ranks[to_merge])
            ]
            symbols[to_merge] = tokens[token_indices[to_merge]] = self.results[
                ranks[to_merge]
            ]
            tokens[token_indices[to_merge + 1]], is_active[to_merge + 1] = -2, False
            ranks[to_merge] = ranks[to_merge - 1] = -1
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            ranks = ranks[active_indices]
            token_indices = token_indices[active_indices]
            stale_indices = np.flatnonzero(ranks < 0)
            ranks[stale_indices] = self._ranks_at(symbols, stale_indices)
        tokens = tokens[tokens != -2]
        return to_list_array(
            sizes_to_offsets(np.diff(np.flatnonzero(tokens < 0), prepend=-1) - 1),
            tokens[tokens >= 0],
        )


class UnsupportedTokenizerError(ValueError):
    """Raised when a tokenizer has steps that the vectorized encoder cannot reproduce."""


class BytePairCodec:
    """BPE encoder and decoder. Loads the vocabulary and merges from the tokenizer file at `path` on the driver."""

    def __init__(self, path: str):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        self.is_lossless = _is_lossless(config)
        if not _is_plain_byte_level_bpe(config) or not (
            self.is_lossless or _uses_end_of_word_suffix(config)
        ):
            raise UnsupportedTokenizerError(
                "Only lossless and word-end byte-level BPE tokenizers are supported."
            )
        model = config["model"]
        self.normalizer, self.pattern = tokenizer.normalizer, (
            _LOSSLESS_PATTERN if self.is_lossless else _WORD_PATTERN
        )
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.merges = MergeTable.of(model["merges"], model["vocab"])
        alphabet = _build_byte_alphabet()
        suffixes = ("", model["end_of_word_suffix"] or "")
        self.byte_ids = np.array(
            [
                [model["vocab"][char + suffix] for char in alphabet]
                for suffix in suffixes
            ]
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self.specials).items()
        }
        if self.is_lossless:
            char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
            id_to_token = {
                token_id: bytes(map(char_to_byte.get, token))
                for token_id, token in id_to_token.items()
            }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a whole text to token ids; null gives an empty array. Special tokens are recognized but not added."""
        return batch_udf(self.encode_batch, "array<int>")(make_valid_utf8(text))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped; a null array gives ''.

        A lossless tokenizer returns the original text, with U+FFFD for any incomplete UTF-8 sequence.
        An end-of-word-suffix tokenizer returns its tokens, suffixes included, joined by spaces.
        """
        return batch_udf(self.decode_batch, "string", 2**20)(token_ids)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts inside a task. See `encode`."""
        chunks, ids_by_chunk = self._encode_chunks(texts)
        return _concat_selected_lists(ids_by_chunk, chunks.ids, chunks.offsets)

    def count_batch(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text without materializing the lists that `encode_batch` returns."""
        chunks, ids_by_chunk = self._encode_chunks(texts)
        return pa.array(chunks.totals(get_sizes(ids_by_chunk)))

    def decode_batch(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode an Arrow array of token id lists inside a task. See `decode`."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        in_vocab = np.append(
            self.tokens.is_valid().to_numpy(zero_copy_only=False), False
        )
        valid_indices = np.flatnonzero(
            in_vocab[np.clip(flat_ids, -1, len(self.tokens))]
        )
        offsets = np.searchsorted(valid_indices, sizes_to_offsets(get_sizes(token_ids)))
        tokens = to_list_array(offsets, self.tokens.take(flat_ids[valid_indices]))
        if not self.is_lossless:
            return pc.binary_join(tokens, " ")
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_chunks(self, texts: pa.Array) -> tuple[WordBatch, pa.ListArray]:
        """Split texts into chunks at whitespace, and return the chunks and the token ids of each distinct chunk."""
        chunks = (
            _split_before_whitespace(texts)
            if self.is_lossless
            else split_words(texts, rb"\S", lower=False)
        )
        words = self._cut_into_words(chunks.distinct.cast(pa.string()))
        dict_array = words.flatten().dictionary_encode()
        return chunks, _concat_selected_lists(
            self._encode_words(dict_array.dictionary),
            dict_array.indices,
            words.offsets.to_numpy(),
        )

    def _cut_into_words(self, chunks: pa.StringArray) -> pa.ListArray:
        """Pre-tokenize each chunk into normalized words and special tokens.

        Most chunks are one Latin word with optional trailing punctuation, and take a vectorized fast path.
        """
        special_pattern = (
            "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            or "\n"
        )
        is_simple = pc.match_substring_regex(
            chunks, "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"
        ).to_numpy(zero_copy_only=False)
        needs_fallback = re.compile(f"[^\0-ɏ]|{special_pattern}").search
        split_latin = regex.compile(self.pattern).findall
        pre_tokenizer = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(self.pattern), "removed", invert=True
        )
        normalize, lower = (
            (str, str)
            if self.is_lossless
            else (self.normalizer.normalize_str, str.lower)
        )

        def split_with_library(chunk: str) -> list[str]:
            words = []
            for part in re.split(f"({special_pattern})", chunk):
                if part in self.specials:
                    words.append(part)
                else:
                    words += [
                        word
                        for word, _ in pre_tokenizer.pre_tokenize_str(normalize(part))
                    ]
            return words

        complex_chunks = chunks.filter(~is_simple).to_numpy(zero_copy_only=False)
        complex_words = [
            (
                split_with_library(chunk)
                if needs_fallback(chunk)
                else split_latin(lower(chunk))
            )
            for chunk in complex_chunks
        ]
        simple_chunks = (
            chunks.filter(is_simple)
            if self.is_lossless
            else pc.utf8_lower(chunks.filter(is_simple))
        )
        words = pa.concat_arrays(
            [
                _split_trailing_punctuation(simple_chunks),
                pa.array(complex_words, pa.list_(pa.string())),
            ]
        )
        return words.take(
            np.where(
                is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
            )
            - 1
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        encoded = [
            pa.array(
                [[token_id] for token_id in self.specials.values()],
                pa.list_(pa.int32()),
            )
        ]
        for batch_slice in slice_by_size(get_sizes(words), _MERGE_BYTES):
            data, offsets = flatten_text_bytes(words[batch_slice])
            symbols = self.byte_ids[0, data]
            last_indices = offsets[1:] - 1
            symbols[last_indices] = self.byte_ids[1, data[last_indices]]
            encoded.append(self.merges.apply(symbols, offsets))
        special_indices = (
            pc.index_in(words, pa.array(list(self.specials), pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        indices = np.where(
            special_indices < 0,
            len(self.specials) + np.arange(len(words)),
            special_indices,
        )
        return pa.concat_arrays(encoded).take(indices)


def encode_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `token_ids` column. Rows are encoded independently, without truncation; null or blank text has no tokens.

    An empty DataFrame stays empty, and an existing `token_ids` column is overwritten.
    """
    return docs_df.withColumn("token_ids", codec.encode("text"))


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `decoded` column with the text decoded from `token_ids`."""
    return encoded_df.withColumn("decoded", codec.decode("token_ids"))


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the config is a BPE covering all bytes, with no extra options and special tokens like <|name|>."""
    model = config["model"]
    unsupported_options = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in config["added_tokens"]:
        unsupported_options += [
            *map(token.get, ("single_word", "normalized")),
            not re.fullmatch(r"<\|\w+\|>", token["content"]),
        ]
    return (
        model["type"] == "BPE"
        and model["vocab"].keys() >= set(_build_byte_alphabet())
        and not any(unsupported_options)
    )


def _is_lossless(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if [
        pre_tokenizer.get(name) for name in ("type", "add_prefix_space", "use_regex")
    ] != ["ByteLevel", False, True]:
        return False
    if model["type"] != "BPE" or (config["decoder"] or {}).get("type") != "ByteLevel":
        return False
    unknown_chars = set(
        "".join([*model["vocab"], *(token["content"] for token in added_tokens)])
    ) - set(_build_byte_alphabet())
    strips_whitespace = any(
        token["lstrip"] or token["rstrip"] for token in added_tokens
    )
    return not (
        config["normalizer"]
        or model["end_of_word_suffix"]
        or unknown_chars
        or strips_whitespace
    )


def _uses_end_of_word_suffix(config: dict) -> bool:
    split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    }
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == [split, byte_level]
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["decoder"]
    )
