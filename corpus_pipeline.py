"""Pipeline that converts raw documents to token IDs for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the folder of the input tables, and processes
the previous stage's output. All stages but the last preserve the input schema. The first stage drops null
and empty texts, and the second drops duplicate rows; when run on its own, a stage handles such rows as
documented by its operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cellmill.llm import queries
from cellmill.llm.decontamination import decontaminate
from cellmill.llm.pseudonyms import pseudonymize
from cellmill.llm.simhash import drop_near_duplicates
from cellmill.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or score below 0.5 for every known language.

    Uses the saved model named in the session config, or else fits one on the `lang` labels of `docs`.
    If neither is available, emits a warning and drops only texts without letters.
    """
    model = queries.load_or_fit_language_model(
        docs, spark.conf.get(queries.LANGUAGE_MODEL_SETTING, None)
    )
    return model.keep_identified(docs, min_score=0.5)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table."""
    return decontaminate(docs, queries.read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in the texts with pseudonyms of the same length, so `n_chars` stays valid."""
    masked_df = pseudonymize(
        docs.select("text", struct("*").alias("row")), queries.get_pseudonym_key(spark)
    )
    return masked_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its `token_ids`, token count, and digests of the IDs and the decoded text."""
    codec = queries.load_word_codec()
    encoded = queries.token_digests(codec, codec.encode("text"), with_ids=True)
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
