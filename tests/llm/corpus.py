"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import json
import random

from cellmill.operators.joins import create_small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "?!... 123 --",
    "a",
    "Two Words",
    "nul\0inside and\x1cseparators\x85next\xa0line end　wide",
    "ΟΔΟΣ Σοφίας İstanbul ǅungla STRAẞE é ́ ≮",
    "漢字だけの文章です。한국어 🙂👩‍👩‍👧 \U0001e900\U0010ffff﻿",
    "it's  THEY'RE we'll 'tis 3.14 ½ ٣  trailing  ",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>\n\n end",
    "a" * 3001,
    "ha " * 2000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ri mon el qua sen di or"
) -> str:
    """Generate deterministic pseudo-words from the given syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_documents(spark, rows, n_partitions: int = 3):
    """Create a DataFrame from (doc_id, text) rows."""
    return create_small_table(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def values(frame, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, frame.select(*columns or "*").collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def with_prefix_space(path, folder):
    """Write a copy of a byte-level tokenizer file with `add_prefix_space` enabled and return its path."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    config["pre_tokenizer"]["add_prefix_space"] = True
    output_path = folder / "variant.json"
    output_path.write_text(json.dumps(config))
    return str(output_path)
