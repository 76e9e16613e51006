"""Near-duplicate document detection using SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count
from lakemart.llm.corpus import document_key, pack_row_struct, iter_word_batches
from lakemart.llm.hamming import build_hamming_edges
from lakemart.llm.tasks import as_bytes, derive_columns
from lakemart.operators.graph import connected_components
from lakemart.operators.joins import JoinSide
from lakemart.operators.skew import estimate_num_partitions
from lakemart.runtime import checkpoint_dataframe, checkpoint_with_metrics

_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with too few words is hashed as one shingle; one with no words returns 0.
    """
    bit_counts = np.zeros(64, np.int64)
    n_shingles = 0
    carryover = []
    for words in iter_word_batches(text.lower()):
        words = carryover + words
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bits = np.unpackbits(hashes).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles = n_shingles + len(bits)
        carryover = words[len(bits) :]
    if carryover and not n_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(carryover), _SEED), signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum ID in its connected component).

    Documents are connected, transitively, if their fingerprints are within a Hamming distance of ``max_distance``.
    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. A row with a
    null ``doc_id`` still connects others, and its ``component_id`` is null only if every ID in its component is null.
    """
    return _with_group_min_key(
        docs.select("doc_id", "text"), shingle_words, max_distance
    ).toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`find_near_duplicates` group, preserving all columns.

    Null IDs sort last. Exactly one row is kept per group, even when IDs or entire rows are duplicated.
    """
    key = F.struct(
        F.isnull("doc_id").alias("unnamed"), document_key().alias("document")
    ).alias("key")
    grouped = _with_group_min_key(docs.select(key, "text"), shingle_words, max_distance)
    canonical_counts = grouped.groupBy("key").agg(
        F.count_if(F.col("key") == F.col("first")).alias("winners")
    )
    # Most documents are kept, so join only on the exceptions: non-canonical keys and canonical keys with multiple rows.
    duplicate_keys = JoinSide(canonical_counts.filter("winners != 1"))
    keyed_docs = pack_row_struct(docs, key)
    deduplicated = duplicate_keys.join_to(keyed_docs, "key", "left_anti")
    tied_keys = JoinSide(duplicate_keys.rows.filter("winners > 1").select("key"))
    if not tied_keys.is_empty:
        deduplicated = deduplicated.unionByName(
            tied_keys.join_to(keyed_docs, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _with_group_min_key(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Map (key, text) rows to ``key``, ``fingerprint`` and ``first``, the minimum key in the near-duplicate group."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(values: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [fingerprint(text, shingle_words) for text in as_bytes(values)],
                pa.int64(),
            )
        ]

    # Overwrite the text column with the fingerprint to avoid serializing the text back from the Python workers.
    fingerprints = derive_columns(
        texts.toDF("key", "text"), ["text"], {"text": "bigint"}, compute_fingerprints
    ).toDF("key", "fingerprint")
    fingerprints, metrics = checkpoint_with_metrics(fingerprints, rows=row_count())
    n_partitions = estimate_num_partitions(texts.sparkSession, metrics["rows"])

    # Collapse identical fingerprints into a single vertex before the similarity search.
    vertices = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("first"), row_count().alias("copies")
    )
    vertices = checkpoint_dataframe(vertices.coalesce(n_partitions))
    components = connected_components(build_hamming_edges(vertices, max_distance)).toDF(
        "fingerprint", "component"
    )
    duplicates = vertices.join(components, "fingerprint", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = checkpoint_dataframe(
        duplicates.withColumn(
            "component", F.coalesce("component", "fingerprint")
        ).coalesce(n_partitions)
    )
    min_keys = JoinSide(
        duplicates.groupBy("component")
        .agg(F.min("first").alias("first"))
        .coalesce(n_partitions)
    )
    min_key_lookup = JoinSide(
        min_keys.join_to_skewed(
            duplicates.select("fingerprint", "component"), "component", ["fingerprint"]
        )
    )
    joined = min_key_lookup.join_to_skewed(fingerprints, "fingerprint", ["key"])
    return joined.select(
        "key", "fingerprint", F.coalesce("first", "key").alias("first")
    )
