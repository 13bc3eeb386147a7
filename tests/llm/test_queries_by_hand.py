"""Check queries end to end against independent pure-Python references. Texts, insults and URLs are synthetic."""

import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import explode, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from cellmill.llm import queries
from cellmill.llm.frames import get_tokenizer_path
from cellmill.operators.joins import create_small_table
from tests.llm.corpus import create_documents, sort_rows, generate_text, values


def tokenize(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def extract_toxicity_features(text):
    words = tokenize(text)
    features = {"bias", *(("word", word) for word in words)}
    for gap in (1, 2, 3):
        features |= {(gap, *pair) for pair in zip(words, words[gap:])}
    for length in range(3, 8):
        for stem, count in Counter(word[:length] for word in words).items():
            features |= {
                ("stem", stem, occurrence) for occurrence in range(min(count, 2))
            }
    return features


def test_toxicity_scores(spark, tmp_path):
    labels = {n: int(n % 3 == 0) for n in range(60)}
    texts = {
        n: generate_text(n, 5) + " Grümph, grümphing!" * label
        for n, label in labels.items()
    } | {60: None, 61: "", 62: "?!"}
    docs = create_documents(spark, texts.items())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    create_small_table(
        spark, [*labels.items(), (60, None)], "doc_id long, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    grad_sums = defaultdict(float)
    squared_grad_sums = defaultdict(float)

    def compute_weight(feature):
        norm = math.sqrt(squared_grad_sums[feature])
        numerator = (
            -grad_sums[feature]
            if feature == "bias"
            else max(-grad_sums[feature] - 1 - 2 * norm, 0)
        )
        return 4 * numerator / (1 + norm)

    def score(text):
        return 1 / (
            1 + math.exp(-sum(map(compute_weight, extract_toxicity_features(text))))
        )

    epochs_df = docs.withColumn("epoch", explode(lit([1, 2, 3, 4, 5])))
    for doc_id, text, _ in epochs_df.orderBy(
        "epoch", xxhash64("doc_id", "epoch", "text")
    ).collect():
        if doc_id in labels and fold(doc_id, 5):
            gradient = score(text) - labels[doc_id]
            for feature in extract_toxicity_features(text):
                norm_delta = math.sqrt(
                    squared_grad_sums[feature] + gradient**2
                ) - math.sqrt(squared_grad_sums[feature])
                grad_sums[feature] += gradient - norm_delta / 4 * compute_weight(
                    feature
                )
                squared_grad_sums[feature] += gradient**2

    expected = [
        (
            doc_id,
            fold(doc_id, 5) == 0,
            pytest.approx(score(text), abs=1e-3),
            int(score(text) >= 0.5),
        )
        for doc_id, text in texts.items()
    ]
    assert sorted(values(queries.toxicity_scores(spark, str(tmp_path)))) == expected
    assert {predicted for *_, predicted in expected} == {0, 1}


def test_document_languages(spark, tmp_path):
    model = SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))
    special_checks = model.is_byte, model.is_control, model.is_unknown
    pieces = {
        model.id_to_piece(n)
        for n in range(len(model))
        if not any(check(n) for check in special_checks)
    } | {"▁"}
    vocab_size = len(pieces) + 0x110000 // 128

    def list_segmentations(suffix):
        heads = [suffix[:n] for n in range(1, len(suffix) + 1) if suffix[:n] in pieces]
        return (
            [
                [head, *tail]
                for head in heads
                for tail in list_segmentations(suffix[len(head) :])
            ]
            if suffix
            else [[]]
        )

    def score_paths(word, piece_prob):
        return [
            (path, math.prod(map(piece_prob, path)))
            for path in list_segmentations("▁" + word)
        ]

    def run_em_step(piece_prob, words):
        counts = Counter()
        for word in words:
            scored_paths = score_paths(word, piece_prob)
            total = sum(prob for _, prob in scored_paths)
            for path, prob in scored_paths:
                for piece in path:
                    counts[piece] += prob / total
        total_count = counts.total()
        return lambda piece: 0.99 * counts[piece] / total_count + 0.01 / vocab_size

    syllables = {"aa": "a ta ri", "oo": "o ta ri"}
    rows = [
        (generate_text(n, 6, syllables[lang]), lang)
        for n, lang in enumerate(6 * list(syllables))
    ]
    rows += [(None, "aa"), ("", "oo"), ("?!", "aa"), ("Tari", None), ("ri, ta", None)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    create_small_table(
        spark, rows, "doc_id long, text string, lang string"
    ).write.parquet(f"{tmp_path}/documents.parquet")

    lang_scores = defaultdict(dict)
    for lang in syllables:
        train_words = [
            word
            for doc_id, text, label in rows
            if label == lang and fold(doc_id, 4) != 2
            for word in tokenize(text)
        ]
        piece_prob = run_em_step(lambda _: 1 / vocab_size, train_words)
        for _ in range(3):
            piece_prob = run_em_step(piece_prob, train_words)
        for doc_id, text, _ in rows:
            word_probs = (
                sum(prob for _, prob in score_paths(word, piece_prob))
                for word in tokenize(text)
            )
            lang_scores[doc_id][lang] = len(train_words) * math.prod(word_probs)

    def predict_language(doc_id, text):
        best_lang = max(lang_scores[doc_id], key=lang_scores[doc_id].get)
        posterior = lang_scores[doc_id][best_lang] / sum(lang_scores[doc_id].values())
        return (best_lang, pytest.approx(posterior)) if tokenize(text) else ("und", 0)

    expected = [
        (doc_id, fold(doc_id, 4) == 2, *predict_language(doc_id, text))
        for doc_id, text, _ in rows
    ]
    assert sorted(values(queries.document_languages(spark, str(tmp_path)))) == expected


def test_url_verdicts_with_configured_blocklist(spark, tmp_path, configure):
    rules = {
        "net/": "block",
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
    }
    blocklist = ["bad.org", "shop.example.com"]
    hosts = [
        "Example.NET",
        "a.example.net",
        "notexample.net",
        "example.com",
        "planet",
        "notbad.org",
        "x.bad.org",
        *blocklist,
    ]
    suffixes = [
        "",
        "/",
        "/en/a?b#c",
        "/EN/",
        "/de/",
        "/de",
        "/fr/x",
        "?to=/en/",
        "#/fr/",
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        *(f"https://{host}{suffix}" for host, suffix in product(hosts, suffixes)),
    ]
    create_small_table(
        spark, enumerate(urls), "page_id long, url string"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    create_small_table(spark, zip(blocklist), "domain string").write.parquet(
        f"{tmp_path}/blocklist"
    )
    configure({queries.BLOCKLIST_SETTING: f"{tmp_path}/blocklist"})

    def classify_url(url):
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.lower(), slash + rest
        domains = [host.split(".", n)[-1] for n in range(host.count(".") + 1)]
        matching_rules = [
            rule
            for rule in rules
            if any((domain + path).startswith(rule) for domain in domains)
        ]
        rule = max(matching_rules, key=len, default=None)
        return (
            host,
            path,
            rule,
            rules.get(rule, "block" if set(domains) & set(blocklist) else "allow"),
        )

    actual = values(
        queries.url_verdicts(spark, str(tmp_path)),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == sort_rows(
        (page_id, *classify_url(url)) for page_id, url in enumerate(urls)
    )
