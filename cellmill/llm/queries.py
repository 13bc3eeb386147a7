"""Predefined corpus queries, each applying one operator to a full table in `data_dir`.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id, text),
`pages` (page_id, url) and `embeddings` (vec_id, embedding). Vocabulary files are loaded from the directory
specified by TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from cellmill.llm import quality
from cellmill.llm.batches import (
    batch_udf,
    flatten_text_bytes,
    sizes_to_offsets,
    get_sizes,
)
from cellmill.llm.bpe import BytePairCodec
from cellmill.llm.centroids import cluster_vectors, quantize_embeddings
from cellmill.llm.decontamination import find_longest_matches, mark_contamination
from cellmill.llm.frames import is_in_fold, get_tokenizer_path
from cellmill.llm.language import LanguageModel, Vocabulary, fit_language_model
from cellmill.llm.line_dedup import drop_common_lines
from cellmill.llm.periodic_runs import collapse_runs, summarize_runs
from cellmill.llm.pseudonyms import pseudonymize
from cellmill.llm.repeats import remove_repeats
from cellmill.llm.simhash import near_duplicate_groups
from cellmill.llm.token_counts import TokenCountCache, TokenCounter
from cellmill.llm.toxicity import fit_toxicity_model
from cellmill.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    find_domains_with_terms,
    classify_urls,
)
from cellmill.operators.joins import broadcast_if_small
from cellmill.workspace import materialize, new_folder_path

PSEUDONYM_KEY_SETTING = "spark.cellmill.pseudonyms.secret"
LANGUAGE_MODEL_SETTING = "spark.cellmill.language.model"
BLOCKLIST_SETTING = "spark.cellmill.urls.blocklist"
TOKEN_CACHE_SETTING = "spark.cellmill.tokenCounts.cache"
CONTEXT_TOKENS = 1024
N_CLUSTERS = 8

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Domain name keywords that indicate advertising, adult, gambling and spam sites.
BLOCKED_TERMS = ("ads", "adult", "bets", "betting", "casino", "porn", "spam", "xxx")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_codec() -> BytePairCodec:
    return BytePairCodec(get_tokenizer_path("word_bpe_49k.json"))


def load_or_fit_language_model(
    docs: DataFrame, model_path: str | None = None
) -> LanguageModel:
    """Load the model from `model_path` if given, otherwise fit one on the 75% training split of `docs`."""
    vocabulary = Vocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    if model_path:
        return LanguageModel.load(docs.sparkSession, model_path, vocabulary)
    return fit_language_model(docs.where(~is_in_fold(4, 2)), vocabulary)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the pseudonymization secret from the session config.

    Falls back to a publicly known key, which preserves formats and linkability but provides no privacy.
    """
    if secret := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return secret.encode()
    warnings.warn(
        f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms.",
        stacklevel=2,
    )
    return b"public demonstration key"


def token_digests(
    codec: BytePairCodec, token_ids: Column, with_ids: bool = False
) -> Column:
    """Return the token count and SHA-256 digests of the token ids (32-bit little-endian) and the decoded text.

    When applied directly to `codec.encode`, both UDFs run in the same Python worker.
    Set `with_ids` to include the token ids in the output.
    """

    def sha256(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(data[start:end]).hexdigest()
                for start, end in zip(offsets, offsets[1:])
            ]
        )

    def compute_digests(ids: pa.ListArray) -> pa.StructArray:
        columns = {
            "n_tokens": get_sizes(ids),
            "ids_sha256": sha256(
                ids.flatten().to_numpy().astype("<u4"), sizes_to_offsets(get_sizes(ids))
            ),
            "decoded_sha256": sha256(*flatten_text_bytes(codec.decode_batch(ids))),
        }
        return pa.record_batch(
            {"token_ids": ids} | columns if with_ids else columns
        ).to_struct_array()

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return batch_udf(
        compute_digests,
        f"token_ids array<int>, {schema}" if with_ids else schema,
        2**18,
    )(token_ids)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarize the result per document."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, excluding the 20% `held_out` split from model training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(5, 0)
    model = fit_toxicity_model(
        docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching benchmark items."""
    flagged = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def benchmark_longest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest exact corpus match starting at each word of each benchmark item, and its first location."""
    return find_longest_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (linked at Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from model training."""
    docs = read_table(spark, data_dir, "documents")
    return (
        load_or_fit_language_model(docs)
        .identify(docs)
        .select("doc_id", is_in_fold(4, 2).alias("held_out"), "lang_pred", "score")
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    codec = load_word_codec()
    digests = token_digests(codec, codec.encode("text")).alias("digests")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and report the locations of the replacements."""
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", size("findings").cast("long").alias("n_findings"), "findings"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, base policy result and final keep/drop decision."""
    metrics = materialize(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed")
    return quality.apply_policy(metrics).select(
        *base_cols, base_failed, "kept", "policy_version", "failures", "failed_rules"
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each rule alone filters out, for each version of the quality policy."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using `URL_RULES`, falling back to a domain blocklist.

    The blocklist is the Parquet table (with a `domain` column) configured by `BLOCKLIST_SETTING`.
    If unset, it defaults to the domains whose names contain any of `BLOCKED_TERMS`.
    """
    pages = read_table(spark, data_dir, "pages")
    blocklist_path = spark.conf.get(BLOCKLIST_SETTING, None)
    blocklist = (
        spark.read.parquet(blocklist_path)
        if blocklist_path
        else find_domains_with_terms(pages, BLOCKED_TERMS)
    )
    classified = classify_urls(pages, blocklist, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "listed_domain"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count byte-level BPE tokens per document. The cache starts empty unless `TOKEN_CACHE_SETTING` is set."""
    cache_path = spark.conf.get(TOKEN_CACHE_SETTING, None) or new_folder_path(
        spark, "token-counts"
    )
    cache = TokenCountCache(
        spark, cache_path, TokenCounter(get_tokenizer_path("byte_bpe_50k.json"))
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    counts = cache.count_tokens(
        read_table(spark, data_dir, "documents").withColumn("n_bytes", n_bytes)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten k-means iterations and return each embedding's cluster, squared distance, and cluster and total inertia."""
    vectors = quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), n_components=64
    )
    clustering = cluster_vectors(vectors, N_CLUSTERS, n_rounds=10, seed=3)
    inertias = clustering.assignments.groupBy("cluster").agg(
        F.sum("distance").alias("cluster_inertia")
    )
    cluster_stats = inertias.join(clustering.centroids, "cluster").select(
        "cluster",
        "cluster_inertia",
        F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    enriched = clustering.assignments.join(
        broadcast_if_small(cluster_stats, N_CLUSTERS), "cluster"
    )
    return enriched.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by at least three documents from all but the last one, and summarize the result per document."""
    return drop_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=3, min_chars=20
    ).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def periodic_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse periodic runs of at least four periods and six words, and summarize the result per document."""
    return summarize_runs(
        collapse_runs(
            read_table(spark, data_dir, "documents"), min_exponent=4, min_words=6
        )
    )
