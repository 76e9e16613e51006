"""Near-duplicate text detection using MinHash locality-sensitive hashing (LSH) instead of all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count
from lakemart.functions.text import jaccard, trigrams
from lakemart.operators.skew import count_rows_by_key, spread_join
from lakemart.runtime import (
    checkpoint_dataframe,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

# Self-join output grows quadratically per key, so keys need salting at much lower row counts.
PAIRING_ROWS_PER_SALT = 256


def find_similar_texts(
    texts: DataFrame,
    min_similarity: float,
    num_bands: int = 24,
    hashes_per_band: int = 4,
) -> DataFrame:
    """Find text pairs within each block whose trigram Jaccard similarity is at least ``min_similarity``.

    Expects distinct (``block``, ``text``) rows. Candidates match on a full MinHash band and are verified
    against their complete trigram sets, so ``similarity`` is exact and there are no false positives. A pair
    with similarity *s* is missed with probability ``(1 - s ** hashes_per_band) ** num_bands``: by default
    0.14 percent at 0.7, and under 1 in 100,000 at 0.8 or above. Large buckets are salted across
    tasks rather than capped. Returns ``block``, ``text_a``, ``text_b`` and ``similarity``.
    """
    signatures = checkpoint_dataframe(
        _compute_minhash_signatures(texts, num_bands, hashes_per_band).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    buckets = signatures.selectExpr(
        "id", "size", "posexplode(buckets) AS (band, bucket)"
    )
    shared_buckets = buckets.join(
        count_rows_by_key(buckets, ["bucket"]).filter("_size > 1"),
        "bucket",
        "left_semi",
    )
    # Pair two texts only in their first shared bucket, so each pair is shuffled once.
    preceding_bands = (
        Window.partitionBy("id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shared_buckets = checkpoint_dataframe(
        shared_buckets.select(
            "bucket",
            "id",
            "size",
            F.collect_list("bucket").over(preceding_bands).alias("earlier"),
        )
    )
    bucket_pairs = spread_join(
        shared_buckets.toDF("bucket", "a", "size_a", "earlier_a"),
        shared_buckets.toDF("bucket", "b", "size_b", "earlier_b"),
        "bucket",
        ["a"],
        "inner",
        share_rows=PAIRING_ROWS_PER_SALT,
    )
    size_filter = (
        F.expr("least(size_a, size_b) / greatest(size_a, size_b)") >= min_similarity
    )
    candidates = bucket_pairs.filter(
        F.expr("a < b") & size_filter & ~F.arrays_overlap("earlier_a", "earlier_b")
    )
    pairs, metrics = checkpoint_with_metrics(
        candidates.select("a", "b"), rows=row_count()
    )
    for side, other in ("ab", "ba"):
        text_lookup = signatures.selectExpr(
            f"id AS {side}", f"block AS block_{side}", f"text AS text_{side}"
        )
        pairs = spread_join(
            pairs, text_lookup, side, [other], "inner", known_rows=metrics["rows"]
        )
    pairs = pairs.filter("block_a = block_b").selectExpr(
        "block_a AS block",
        "least(text_a, text_b) AS text_a",
        "greatest(text_a, text_b) AS text_b",
    )
    scored_pairs = pairs.withColumn(
        "similarity", jaccard(trigrams("text_a"), trigrams("text_b"))
    )
    return scored_pairs.filter(F.col("similarity") >= min_similarity)


def _compute_minhash_signatures(
    texts: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Compute each text's trigram count and LSH bucket per band. Using aggregates keeps the hashing in codegen."""
    # Rows are small but CPU-intensive, so size-based partitioning would produce too few tasks.
    repartitioned = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "text"
    )
    hashed = repartitioned.withColumn(
        "trigram", F.explode(trigrams("text"))
    ).withColumn("trigram", F.xxhash64("trigram"))

    def build_bucket_expr(band: int) -> str:
        minhash_exprs = (
            f"min(xxhash64({band * hashes_per_band + hash_index}, trigram))"
            for hash_index in range(hashes_per_band)
        )
        return f"xxhash64(block, {', '.join(minhash_exprs)})"

    buckets = F.expr(f"array({', '.join(map(build_bucket_expr, range(num_bands)))})")
    return hashed.groupBy("block", "text").agg(
        row_count().alias("size"), buckets.alias("buckets")
    )
