"""Small synthetic test corpora and pure Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfcast.llm.tokenizer import tokenizer_file

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "key row row_id words position kept n_words size block length positions n_hit component_id a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "  Padded Text \n",
    "ÉCOLE école İstanbul ΟΔΟΣ ß",
    "no\u00a0break\u2003em\u2028line\x85next\x1cfile",
    "nul\x00byte and 😀 😀 家族, it's <|endoftext|>  <|endoftext|>.",
    "e\u0301 \u0301x back\\slash",
]


def prose(seed: int, n_words: int, n_distinct: int = 5000) -> str:
    rng = random.Random(f"prose {seed}")
    return " ".join(f"w{rng.randrange(n_distinct):04d}" for _ in range(n_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of up to three partitions from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    return spark.createDataFrame(
        [(*row, "en", "web")[:4] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering the edge case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, prose(-1, 60_000), prose(-2, 30)], first_id)
    )
    return [
        *rows,
        rows[-1],
        (first_id - 1, prose(-3, 30)),
        (first_id - 1, prose(-4, 30)),
        (None, prose(-5, 30)),
    ]


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def shingle_set(text: str | None, shingle_size: int) -> frozenset[tuple[str, ...]]:
    words = split_on_whitespace(lower(text))
    return frozenset(
        sliding_windows(words, min(shingle_size, len(words))) if words else ()
    )


def encode_texts(
    tokenizer_name: str, texts: Iterable[str | None], eos_token_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for text in texts
    ]


def brute_force_components(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) for each row, using all-pairs Jaccard similarity."""
    doc_shingles = [(doc_id, shingle_set(text, shingle_size)) for doc_id, text in rows]
    parent = {doc_id: doc_id for doc_id, _ in rows}

    def find_root(doc_id: int | None) -> int | None:
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in doc_shingles
            if shingles and doc_id is not None
        ],
        2,
    ):
        overlap = len(shingles_a & shingles_b)
        if overlap and overlap >= threshold * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            min_root, max_root = sorted([find_root(id_a), find_root(id_b)])
            parent[max_root] = min_root
    return [
        (doc_id, len(shingles), find_root(doc_id)) for doc_id, shingles in doc_shingles
    ]
