"""Corpus table schemas, and the document and word helpers shared by all operators."""

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.schemas import Layout

DOCUMENTS = Layout(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Layout("pages", {"page_id": "bigint", "url": "string", "html": "string"})

# A word is a sequence of characters other than ASCII whitespace.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_WHITESPACE_BYTE_PATTERN = re.compile(f"[{WHITESPACE_CHARS}]".encode())
_STRETCH_BYTES = 1 << 20


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a sortable, non-null key that distinguishes different texts with a duplicate or null ``doc_id``."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.hash("text").alias("version")
    )


def pack_row_struct(rows: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct so their names cannot collide with ``extra_cols``."""
    return rows.select(F.struct("*").alias("row"), *extra_cols)


def detach_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``row`` struct of all columns, with ``row.text`` blanked to avoid a copy."""
    packed_df = pack_row_struct(
        docs, F.col("doc_id").alias("doc_id"), F.col("text").alias("text")
    )
    return packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))


def reattach_text(
    rows: DataFrame, *extra_cols: str, changed: Column | None = None
) -> DataFrame:
    """Undo :func:`detach_text` and append ``extra_cols``. Recompute ``n_chars`` where ``changed`` is true."""
    row = F.col("row").withField("text", F.col("text"))
    row_schema = rows.schema["row"].dataType
    if changed is not None and "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(changed, length).otherwise(F.col("row.n_chars"))
        )
    return rows.withColumn("row", row).select("row.*", *extra_cols)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes in ``data``."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Yield words in batches of about 1 MB of text, since a word list takes ten times the memory of its text."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_BYTE_PATTERN.search(text, start + _STRETCH_BYTES)
        end = whitespace_match.start() if whitespace_match else len(text)
        yield text[start:end].split()
        start = end
