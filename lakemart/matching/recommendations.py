"""Content-based recommendations of similar movies and series.

Each title has *facets*: title words, genres, release period, runtime and rating. A *profile* is a
combination of facets, and two titles match on it if they agree on every facet it contains.
Similarity, from 0 to 1, is the total weight of the highest-scoring matching profile. Shared words
are weighted by inverse document frequency (IDF), so sequels match while stop words add almost nothing.
"""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.buckets import log_bucket, bucket_start
from lakemart.functions.measures import row_count
from lakemart.functions.text import words
from lakemart.operators.neighbours import find_nearest_neighbours
from lakemart.operators.skew import spread_join
from lakemart.plans.enrich import alias_for_join
from lakemart.runtime import checkpoint_dataframe, checkpoint_with_metrics
from lakemart.schemas import MOVIE_TYPE, RATING_SCALE, SERIES_TYPES

# "genres" matches the full genre set and "genre" any single genre; "years" is a five-year bucket within a decade.
FACET_WEIGHTS = {
    "word": 0.40,
    "genres": 0.25,
    "genre": 0.12,
    "years": 0.12,
    "decade": 0.08,
    "form": 0.08,
    "length": 0.07,
    "reception": 0.08,
}

# The broad profiles at the end are fallbacks for titles with sparse metadata.
PROFILES = (
    ("word", "genres", "years", "form", "length", "reception"),
    ("word", "genres", "form"),
    ("word", "genre", "decade", "form"),
    ("word", "genre"),
    ("word",),
    ("genres", "years", "form", "length", "reception"),
    ("genres", "years", "form", "length"),
    ("genres", "decade", "form", "reception"),
    ("genres", "decade", "form"),
    ("genres", "form"),
    ("genre", "years", "form", "length"),
    ("genre", "decade", "form"),
    ("years", "form", "length", "reception"),
    ("decade", "form"),
    ("genre", "form"),
    ("form",),
    (),
)


def extract_facets(titles: DataFrame) -> DataFrame:
    """Extract facets for the movies and series in the wide titles table. Unknown facets are null and never match."""
    genre_set = F.sort_array(F.array_distinct("genres"))
    return titles.filter(F.col("title_type").isin(MOVIE_TYPE, *SERIES_TYPES)).select(
        "tconst",
        "primary_title",
        F.coalesce("num_votes", F.lit(0)).alias("popularity"),
        words("primary_title").alias("words"),
        F.when(F.size("genres") > 0, genre_set).alias("genres"),
        bucket_start("start_year", 5).alias("years"),
        "decade",
        (F.col("title_type") == MOVIE_TYPE).alias("form"),
        log_bucket("runtime_minutes", 1.25).alias("length"),
        F.when(
            F.col("average_rating").between(*RATING_SCALE), F.floor("average_rating")
        ).alias("reception"),
    )


def similar_titles(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` similar titles per movie or series, with their shared facets. Ties favour more votes."""
    facets, metrics = checkpoint_with_metrics(extract_facets(titles), rows=row_count())
    word_facets = _with_word_rarity(facets, metrics["rows"])
    blocking_keys = _build_blocking_keys(word_facets, by_word=True).union(
        _build_blocking_keys(facets, by_word=False)
    )
    neighbours = checkpoint_dataframe(
        find_nearest_neighbours(checkpoint_dataframe(blocking_keys), k)
    )

    enriched = spread_join(
        neighbours,
        alias_for_join(facets, "neighbour", similar_title="primary_title"),
        "neighbour",
        ["item"],
    )
    shared_facets = F.array(
        *(F.lit(list(profile)).cast("array<string>") for profile in PROFILES)
    )[F.col("kind")]
    return enriched.join(
        alias_for_join(facets, "item", primary_title="primary_title"), "item"
    ).select(
        F.col("item").alias("tconst"),
        "primary_title",
        F.col("rank").alias("similar_rank"),
        F.col("neighbour").alias("similar_tconst"),
        "similar_title",
        F.col("score").alias("similarity"),
        shared_facets.alias("shared"),
    )


def _with_word_rarity(facets: DataFrame, title_count: int) -> DataFrame:
    """Return one row per title and shared word, with ``rarity``: IDF scaled from 1 (two titles) to about 0 (all titles)."""
    title_words = facets.withColumn("word", F.explode("words")).drop(
        "words", "primary_title"
    )
    idf = F.log((title_count + 1) / F.col("count")) / log(max(title_count + 1, 3) / 2)
    idf_by_word = (
        title_words.groupBy("word")
        .count()
        .filter("count > 1")
        .select("word", idf.alias("rarity"))
    )
    return spread_join(title_words, idf_by_word, "word", ["tconst"], "inner")


def _build_blocking_keys(facets: DataFrame, by_word: bool) -> DataFrame:
    """Return one row per title and blocking key, a hash of a profile and the title's facet values for it."""

    def build_profile_expr(profile_id: int, profile: tuple[str, ...]) -> str:
        weights = (
            f"{FACET_WEIGHTS[facet]}D" + (" * rarity" if facet == "word" else "")
            for facet in profile
        )
        score = f"round({' + '.join(['0D', *weights])}, 4)"
        key_struct = f"struct(xxhash64({', '.join([str(profile_id), *profile])}) AS trait, {score} AS score, {profile_id} AS kind)"
        not_null_checks = [f"{facet} IS NOT NULL" for facet in profile]
        dedupe_condition = (
            "true" if "genre" in profile else "coalesce(genre_place, 0) = 0"
        )
        return f"CASE WHEN {' AND '.join([dedupe_condition, *not_null_checks])} THEN {key_struct} END"

    key_exprs = [
        build_profile_expr(profile_id, profile)
        for profile_id, profile in enumerate(PROFILES)
        if ("word" in profile) == by_word
    ]
    by_genre = facets.select(
        "*", F.posexplode_outer("genres").alias("genre_place", "genre")
    )
    blocking_keys = by_genre.selectExpr(
        "tconst AS item", "popularity", f"inline(array({', '.join(key_exprs)}))"
    )
    return blocking_keys.filter(not_null("trait"))
