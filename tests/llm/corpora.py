"""Small corpora for tests. All words and texts are synthetic."""

from __future__ import annotations

import os
import re
import string
from random import Random

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Text fragments that tend to expose splitting, case conversion or encoding bugs.
EDGE_CASE_FRAGMENTS = [
    *[" "] * 12,
    *"\n\n\t\r\x0b\x0c\x00\x1c\x1f\x85\xa0   　﻿́",
    *".,!?'|#<>_-0179",
    *[
        "word",
        "Word",
        "the",
        "'s",
        "'LL",
        "É",
        "é",
        "e",
        "ß",
        "İ",
        "ΟΔΟΣ",
        "字",
        "😀",
        "½",
        "ǅ",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts numbered from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return make_df(spark, DOCUMENTS_SCHEMA, pairs)


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_texts(count: int, seed: int = 0) -> list[str | None]:
    rng = Random(seed)
    random_texts = (
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(40)))
        for _ in range(count)
    )
    return [None, "", " \n\t", *random_texts]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
