"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.functions.frames import create_local_df
from retail_marts.llm.tables import SCHEMAS

SYLLABLES = (
    "an",
    "ble",
    "cor",
    "den",
    "é",
    "fi",
    "gü",
    "ho",
    "ing",
    "lo",
    "mar",
    "ñu",
    "ost",
    "ra",
    "the",
    "vi",
)

CLASHING_COLUMNS = (
    *(
        "row",
        "rest",
        "cell",
        "uniform",
        "digest",
        "salt",
        "wins",
        "copies",
        "label",
        "pivot",
        "v",
        "at",
        "dotted.name",
    ),
    *(
        "kept",
        "keep_id",
        "n_words",
        "rule",
        "quality",
        "probability",
        "topic",
        "n_tokens",
        "token_ids",
        "secrets",
    ),
    *(
        "score",
        "passages",
        "features",
        "draw",
        "words",
        "part",
        "mask",
        "short",
        "terms",
        "round_trip",
        "decoded_text",
    ),
)


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique placeholders."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


LONG_TEXT = generate_prose(0, 60_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, LONG_TEXT),
    (5, LONG_TEXT + " coda"),
    (6, generate_prose(6, 80)),
    (6, generate_prose(6, 80)),
    (7, generate_prose(6, 80)),
    (None, generate_prose(8, 80)),
    (None, None),
    (-(2**63), "\x00 😀 two words\r\n"),
    (2**63 - 1, generate_prose(9, 50)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (ID, text) pairs. Every third language and every fourth source is null."""
    document_rows = [
        (
            doc_id,
            text,
            (None, "en", "fr")[(doc_id or 0) % 3],
            (None, "a", "a", "b")[(doc_id or 0) % 4],
            len(text or ""),
        )
        for doc_id, text in rows
    ]
    return create_local_df(spark, document_rows, SCHEMAS["documents"])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = words_of(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
        if words
    }


def reference_connected_components(
    rows: Iterable[tuple[int, str | None]], shingle_size: int, min_jaccard_pct: int = 80
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= min_jaccard_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    ]
