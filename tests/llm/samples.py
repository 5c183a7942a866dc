"""Small test corpora. All text, addresses and numbers are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tallygrid.llm.tokens import EncodingConfig, vocabulary_path

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "doc",
    "doc_",
    "place",
    "edits",
    "score",
    "kept",
    "digest",
    "_salt",
    "a.b",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share almost no word 5-grams."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na re si to vu an el or".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (7, "The same  text,\tspaced\r\notherwise."),
    (3, "The same text, spaced otherwise."),
    (3, "The same text, spaced otherwise."),
    (None, "The same text, spaced\x0b\x0cotherwise."),
    (4, " The same text, spaced otherwise."),
    (5, None),
    (6, ""),
    (None, None),
    (8, " \n\t "),
    (9, "One id, first text"),
    (9, "One id, second text"),
    (None, "No id at all"),
    (
        -(2**63),
        "Straße İstanbul ΟΔΟΣ e\u0301 😀 漢字 no\u00a0break\u2028\x00\x1c\ufeff it's ▁ <s>",
    ),
    (2**63 - 1, "12 345 ... <|endoftext|> ?!"),
    (10, random_text(1, 60_000)),
    (11, "x" * 30_000),
]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of ids and texts, with extra columns to expose name collisions."""
    docs = spark.createDataFrame(rows, f"doc_id long, text string{extra_schema}")
    return docs.selectExpr("*", *(f"'own' AS `{name}`" for name in CLASHING_COLUMNS))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def smallest_id(ids: list[int | None]) -> int | None:
    return min((i for i in ids if i is not None), default=None)


def make_word_encoding(end_id: int) -> EncodingConfig:
    return EncodingConfig(vocabulary_path("word_bpe_49k.json"), end_id, by_word=True)
