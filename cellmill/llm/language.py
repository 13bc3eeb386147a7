"""Language identification with one unigram model per language over a fixed vocabulary of subword pieces.

A word's probability in a language is the sum over all its segmentations into pieces, computed with the
forward algorithm on the word's lattice. The piece probabilities are fitted by expectation-maximization
(EM). Pieces never cross word boundaries, so a text's likelihood is a product over its words, and both
training and scoring only need to process distinct words.

Words are lowercased runs of ASCII letters and non-ASCII characters. An out-of-vocabulary character maps
to a fallback piece for its Unicode block, so unknown scripts can still be distinguished.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cellmill.llm.batches import (
    batch_udf,
    slice_by_size,
    flatten_text_bytes,
    sizes_to_offsets,
    offsets_to_parent_indices,
    get_sizes,
    split_words,
    stable_argsort,
)
from cellmill.llm.frames import safe_lower, private_name
from cellmill.operators.joins import create_small_table
from cellmill.workspace import short_lived

UNDETERMINED = "und"
WORD_START = "▁"
MAX_MODEL_BYTES = 256 * 2**20

_WORD_BYTE_PATTERN = rb"[A-Za-z\x80-\xff]"
_CODE_BITS, _BLOCK_BITS = 21, 7
_TEXT_BYTES, _LATTICE_BYTES = 2**24, 2**17


@dataclass(frozen=True)
class Vocabulary:
    """A trie of pieces. `steps` holds the sorted (node, character) transitions; `steps[n]` leads to `targets[n]`."""

    steps: np.ndarray
    targets: np.ndarray
    piece_at: np.ndarray
    n_pieces: int

    @classmethod
    def of(cls, pieces: Sequence[str]) -> Vocabulary:
        pieces = list(dict.fromkeys([*pieces, WORD_START]))
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = np.array(
            [
                nodes[prefix[:-1]] << _CODE_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        node_to_piece = np.full(len(nodes), -1)
        node_to_piece[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        return cls(
            np.sort(transitions),
            np.argsort(transitions) + 1,
            node_to_piece,
            len(pieces),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Build a vocabulary from the text pieces of a SentencePiece model, ignoring its scores and merges."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        text_ids = (
            n
            for n in range(len(model))
            if not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n))
        )
        return cls.of([model.id_to_piece(n) for n in text_ids])

    @property
    def size(self) -> int:
        """The number of pieces, including the fallback pieces for Unicode blocks."""
        return self.n_pieces + (0x110000 >> _BLOCK_BITS)

    def matches(self, code_points: np.ndarray) -> np.ndarray:
        """Return the rows (start, end, piece ID) of all piece matches in `code_points`, where 0 ends each word."""
        starts = np.flatnonzero(code_points)
        char_pieces = self.n_pieces + (code_points >> _BLOCK_BITS)
        multi_char_matches = []
        active = starts
        nodes = np.zeros(len(starts), np.int64)
        length = 0
        while active.size:
            lookup_keys = nodes << _CODE_BITS | code_points[active + length]
            indices = np.searchsorted(self.steps[:-1], lookup_keys)
            matched = np.flatnonzero(self.steps[indices] == lookup_keys)
            active = active[matched]
            nodes = self.targets[indices[matched]]
            length = length + 1
            terminal = np.flatnonzero(self.piece_at[nodes] >= 0)
            if length == 1:
                char_pieces[active[terminal]] = self.piece_at[nodes[terminal]]
            else:
                multi_char_matches.append(
                    [
                        active[terminal],
                        active[terminal] + length,
                        self.piece_at[nodes[terminal]],
                    ]
                )
        return np.hstack(
            [[starts, starts + 1, char_pieces[starts]], *multi_char_matches]
        )


class Lattice:
    """The segmentation lattice of a batch of words. Nodes are character boundaries, and edges are matching pieces."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        words = words.cast(pa.string())
        delimited_bytes, _ = flatten_text_bytes(
            pc.binary_join_element_wise(WORD_START, words, "\0", "")
        )
        code_points = np.frombuffer(
            delimited_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        self.first = offsets[:-1]
        self.last = offsets[1:] - 1
        self.word_at = offsets_to_parent_indices(offsets)
        self.starts, self.ends, self.pieces = vocabulary.matches(code_points)

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_p: np.ndarray,
    ) -> np.ndarray:
        """Run a forward or backward pass over the lattice.

        Returns, per node and column of `log_p`, the log of the total probability of all paths from the word's origin.
        """
        distances = np.abs(targets - origins[self.word_at[targets]])
        order = stable_argsort(distances * len(self.word_at) + targets)
        sources = sources[order]
        targets = targets[order]
        pieces = self.pieces[order]
        group_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        layer_offsets = np.flatnonzero(
            np.diff(distances[order[group_offsets[:-1]]], prepend=-1, append=-1)
        )
        node_log_p = np.zeros((len(self.word_at), log_p.shape[1]))
        for low, high in zip(layer_offsets[:-1], layer_offsets[1:]):
            edges = slice(group_offsets[low], group_offsets[high])
            group_starts = group_offsets[low:high]
            path_log_p = node_log_p.take(sources[edges], axis=0) + log_p.take(
                pieces[edges], axis=0
            )
            node_log_p[targets[group_starts]] = np.logaddexp.reduceat(
                path_log_p, group_starts - group_starts[0]
            )
        return node_log_p

    def log_likelihoods(self, log_p: np.ndarray) -> np.ndarray:
        """Return log-likelihoods of shape (words, languages), given `log_p` of shape (pieces, languages)."""
        return self._sweep(self.first, self.starts, self.ends, log_p)[self.last]

    def expected_counts(self, log_p: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return each piece's expected count under one language's `log_p`, using the forward-backward algorithm."""
        forward = self._sweep(self.first, self.starts, self.ends, log_p[:, None])[:, 0]
        backward = self._sweep(self.last, self.ends, self.starts, log_p[:, None])[:, 0]
        word_ids = self.word_at[self.starts]
        posteriors = np.exp(
            forward[self.starts]
            + log_p[self.pieces]
            + backward[self.ends]
            - forward[self.last[word_ids]]
        )
        return np.bincount(self.pieces, posteriors * frequencies[word_ids], len(log_p))


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model.

    `log_p` holds the piece log-probabilities with shape (pieces, languages) and is limited to `MAX_MODEL_BYTES`.
    """

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_p: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely language of the whole text, and `score`, its posterior probability.

        A text that is null or has no letters gets `und` with score 0, as does every text if the model has no
        languages. Ties go to the language that sorts first. Rows are scored independently, empty input gives
        empty output, and existing `lang_pred` or `score` columns are replaced.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        broadcast = docs.sparkSession.sparkContext.broadcast(
            (vars(self.vocabulary), self.log_p, self.log_priors)
        )
        pred_col = private_name("found")
        predict_udf = batch_udf(
            partial(_predict_languages, shared=broadcast),
            "best int, score double",
            _TEXT_BYTES,
        )
        scored_df = docs.withColumn(pred_col, predict_udf(safe_lower("text")))
        columns = {
            "lang_pred": when(
                _has_letter(), lit(self.languages)[col(pred_col)["best"]]
            ).otherwise(UNDETERMINED),
            "score": when(_has_letter(), col(pred_col)["score"]).otherwise(0.0),
        }
        return scored_df.withColumns(columns).drop(pred_col)

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, wanted: list[str] | None = None
    ) -> DataFrame:
        """Filter to rows predicted to be in a `wanted` language with a score of at least `min_score`.

        Rows are returned unchanged, and `wanted` defaults to all of the model's languages. A uniform baseline
        model is scored as an extra class, so texts in a script that none of the languages uses are rejected.
        If the model has no languages and `wanted` is not given, this warns and keeps all texts with a letter.
        """
        if not self.languages and wanted is None:
            warnings.warn(
                "No language was learned, so no text is rejected for its language.",
                stacklevel=2,
            )
            return docs.where(_has_letter())
        uniform_log_p = np.full(
            (self.vocabulary.size, 1), -np.log(self.vocabulary.size)
        )
        model_args = (
            [*self.languages, UNDETERMINED],
            np.append(self.log_priors, 0),
            np.hstack([self.log_p, uniform_log_p]),
        )
        scored_df = LanguageModel(self.vocabulary, *model_args).identify(
            docs.select("text", struct("*").alias("row"))
        )
        is_allowed = col("lang_pred").isin(
            list(self.languages if wanted is None else wanted)
        )
        return scored_df.where(is_allowed & (col("score") >= min_score)).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, without its vocabulary, as a Parquet table with one row per language."""
        rows = zip(self.languages, self.log_priors.tolist(), self.log_p.T.tolist())
        create_small_table(
            spark, rows, "lang string, log_prior double, log_p array<double>"
        ).write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, vocabulary: Vocabulary
    ) -> LanguageModel:
        """Load a saved model. `vocabulary` must be the one it was fitted with."""
        table = spark.read.parquet(path).toArrow().sort_by("lang")
        log_p = (
            table["log_p"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), vocabulary.size)
        )
        return cls(
            vocabulary,
            table["lang"].to_pylist(),
            table["log_prior"].to_numpy(),
            log_p.T.copy(),
        )


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, n_rounds: int = 4, smoothing: float = 0.01
) -> LanguageModel:
    """Fit a model on all words of the documents with a non-null `lang`.

    `smoothing` is the probability mass spread uniformly over all pieces. It is the same for every language,
    so that unseen pieces don't favor languages with little training text. Labels without any words are skipped.
    Duplicate rows count each time, and empty input gives a model with no languages.
    """
    labeled_df = docs.where(col("lang").isNotNull()).select(
        "lang", safe_lower("text").alias("text")
    )
    partial_counts_df = labeled_df.mapInArrow(
        _count_words, "lang string, word binary, n long"
    )
    uniform = np.full(vocabulary.size, -np.log(vocabulary.size))
    with short_lived(
        partial_counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    ) as words_df:
        n_words = dict(
            sorted(
                words_df.groupBy("lang")
                .sum("n")
                .limit(MAX_MODEL_BYTES // uniform.nbytes + 1)
                .collect()
            )
        )
        if len(n_words) * uniform.nbytes > MAX_MODEL_BYTES:
            raise ValueError(
                f"`lang` has {len(n_words)} or more values, too many for a vocabulary of this size."
            )
        languages, log_p = list(n_words), np.tile(uniform[:, None], len(n_words))
        for _ in range(n_rounds if languages else 0):
            counts = _compute_expected_counts(words_df, vocabulary, languages, log_p)
            log_p = np.log(
                (1 - smoothing) * counts / counts.sum(axis=0)
                + smoothing / vocabulary.size
            )
    return LanguageModel(vocabulary, languages, np.log(list(n_words.values())), log_p)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _split_batches_by_language(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for rows in slice_by_size(get_sizes(language_batch[column]), max_bytes):
                yield language, language_batch[rows]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_batches_by_language(batches, "text", _TEXT_BYTES):
        words = split_words(batch["text"], _WORD_BYTE_PATTERN)
        counts = {"word": words.distinct.cast(pa.binary()), "n": np.bincount(words.ids)}
        yield pa.record_batch(
            {"lang": pa.repeat(language, len(words.distinct))} | counts
        )


def _compute_expected_counts(
    words: DataFrame, vocabulary: Vocabulary, languages: list[str], log_p: np.ndarray
) -> np.ndarray:
    """Run the E-step. Counts are pre-aggregated per partition, so each task shuffles at most the model's size."""
    broadcast = words.sparkSession.sparkContext.broadcast((vars(vocabulary), log_p))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = Vocabulary(**broadcast.value[0])
        current_log_p = broadcast.value[1]
        sums = np.zeros_like(current_log_p)
        for language, batch in _split_batches_by_language(
            batches, "word", _LATTICE_BYTES
        ):
            column = languages.index(language)
            sums[:, column] += Lattice(batch["word"], trie).expected_counts(
                current_log_p[:, column], batch["n"].to_numpy()
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": flat_indices, "n": sums.take(flat_indices)})

    totals = (
        words.mapInArrow(aggregate_partition, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    broadcast.destroy()
    counts = np.zeros_like(log_p)
    counts.put(*(column.to_numpy() for column in totals.columns))
    return counts


def _predict_languages(texts: pa.Array, shared: Broadcast) -> pa.StructArray:
    vocabulary_fields, log_p, log_priors = shared.value
    vocabulary = Vocabulary(**vocabulary_fields)
    words = split_words(texts, _WORD_BYTE_PATTERN)
    scores = np.tile(log_priors, (len(texts), 1))
    for language_ids in np.array_split(
        np.arange(len(log_priors)), len(log_priors) // 16 + 1
    ):
        word_scores, chunk_log_p = np.empty(
            (len(language_ids), len(words.distinct))
        ), log_p.take(language_ids, axis=1)
        for rows in slice_by_size(get_sizes(words.distinct), _LATTICE_BYTES):
            word_scores[:, rows] = (
                Lattice(words.distinct[rows], vocabulary).log_likelihoods(chunk_log_p).T
            )
        scores[:, language_ids] += np.column_stack(
            [words.totals(values) for values in word_scores]
        )
    posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return pa.record_batch(
        {"best": scores.argmax(axis=1).astype(np.int32), "score": posterior}
    ).to_struct_array()
