"""Small synthetic corpora and DataFrame helpers for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan

# Maps each language to its most frequent words and the syllables used to generate other words.
LANGUAGES = {
    "en": ("the of and to a in is that it for", "th er on an re he ed nd ing ly st wh"),
    "de": (
        "der die und in den von zu das mit sich",
        "sch ung ein keit lich ver ü ä ß tz ge au",
    ),
    "ru": ("и в не на что он с как по но", "ст но то ен ов ни ра во ко ль пр ый"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "two words",
    "\x00 \x1c\x1f a\x85b\xa0 c  　\nd​",
    "ΟΔΟΣ İstanbul ǅ ẞ Café ́x ﬁ Å 각",
    "it's I'M they'll 'd ''s 12345 ½ ²",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext",
    "日本語のテキスト😀👩‍👩‍👧 \U0010ffff\n\n\n  indented   \n",
    "a" * 3001,
]


def generate_prose(seed: int, n_words: int, language: str = "en") -> str:
    """Generate synthetic sentences that mix a real language's common words with random pseudo-words."""
    rng, (common_words, syllables) = random.Random(seed), map(
        str.split, LANGUAGES[language]
    )

    def generate_word() -> str:
        return (
            rng.choice(common_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )

    sentences = (
        " ".join(generate_word() for _ in range(min(10, n_words - start)))
        for start in range(0, n_words, 10)
    )
    return "".join(
        sentence.capitalize() + rng.choice([". ", ".\n"]) for sentence in sentences
    ).rstrip()


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names need quoting or collide with the operators' own column names."""
    column_names = ["row", "key", "size", "c0", "a.b", "with space", *extra_names]
    return df.select("*", *(F.lit(name).alias(name) for name in column_names))


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return all(
        row[name] == name
        for row in df.collect()
        for name in ("row", "key", "size", "c0", "a.b")
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])


def has_no_python_udfs(df: DataFrame) -> bool:
    return not any(
        operator in get_physical_plan(df)
        for operator in ("Python", "Pandas", "InArrow")
    )
