"""Detect near-duplicate movies that may be the same film under different ids."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.text import plain_name
from lakemart.matching.families import cluster_by_name
from lakemart.operators.similarity import PAIRING_ROWS_PER_SALT, find_similar_texts
from lakemart.operators.skew import spread_join
from lakemart.runtime import checkpoint_dataframe
from lakemart.schemas import MOVIE_TYPE


def movie_names(titles: DataFrame) -> DataFrame:
    """Return each movie's ``name``: a struct of its year (the blocking key) and normalized title.

    Movies with no year, or with a name too short to compare, are excluded.
    """
    movies = titles.filter(F.col("title_type") == MOVIE_TYPE).filter(
        not_null("start_year")
    )
    name = F.struct(
        F.col("start_year").alias("block"), plain_name("primary_title").alias("text")
    )
    return movies.select("tconst", name.alias("name")).filter("length(name.text) >= 3")


def find_similar_name_pairs(movies: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs ``a``, ``b`` of similar but distinct names from the same year. Names are deduplicated first."""
    pairs = find_similar_texts(movies.select("name.*").distinct(), min_similarity)
    return pairs.selectExpr(
        "struct(block, text_a AS text) AS a",
        "struct(block, text_b AS text) AS b",
        "similarity",
    )


def near_duplicate_movies(titles: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Return same-year movie pairs whose normalized names have a trigram similarity of at least ``min_similarity``."""
    movies = checkpoint_dataframe(movie_names(titles))
    exact_matches = (
        movies.groupBy("name")
        .count()
        .filter("count > 1")
        .selectExpr("name AS a", "name AS b", "1D")
    )
    name_pairs = find_similar_name_pairs(movies, min_similarity).union(exact_matches)

    # Expand name pairs into movie pairs last, so these joins produce few rows that are later discarded.
    salted_join = partial(
        spread_join, spread_by=["one"], how="inner", share_rows=PAIRING_ROWS_PER_SALT
    )
    left_matches = checkpoint_dataframe(
        salted_join(movies.toDF("one", "a"), name_pairs, "a")
    )
    movie_pairs = salted_join(left_matches, movies.toDF("other", "b"), "b")
    return movie_pairs.filter("a != b OR one < other").selectExpr(
        "least(one, other) AS tconst_a",
        "greatest(one, other) AS tconst_b",
        "a.block AS start_year",
        "similarity",
    )


def duplicate_movie_groups(titles: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Return each movie that has a near duplicate, with its group's minimum id and size.

    Groups are the connected components of the :func:`near_duplicate_movies` pairs, but those pairs are never
    materialized: a million copies of one film produce a million rows here, not half a trillion.

    Groups are merge candidates, not confirmed duplicates: a film and a same-year sequel also have similar names.
    """

    def build_name_key_expr(column: str) -> str:
        return f"concat({column}.block, ' ', {column}.text) AS {column}"

    movies = checkpoint_dataframe(movie_names(titles))
    edges = find_similar_name_pairs(movies, min_similarity).selectExpr(
        build_name_key_expr("a"), build_name_key_expr("b")
    )
    clusters = cluster_by_name(
        movies.selectExpr("tconst", build_name_key_expr("name")), edges
    )
    return clusters.filter("cluster_size > 1").toDF("tconst", "group_id", "group_size")
