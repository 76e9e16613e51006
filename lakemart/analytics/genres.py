"""Genre analytics. A title counts once per distinct genre in its list, using exact string matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.measures import pooled_mean_rating, rating_sums, row_count
from lakemart.operators.ranking import top_n_per_group
from lakemart.runtime import checkpoint_dataframe, checkpoint_with_metrics
from lakemart.schemas import MOVIE_TYPE


def weighted_genre_charts(
    titles: DataFrame, top_n: int = 10, prior_votes: int = 1000
) -> DataFrame:
    """Return the top movies per genre by Bayesian average, adding ``prior_votes`` votes at the global mean rating.

    This shrinks ratings with few votes toward the mean and barely affects ratings with many votes.
    """
    movies_df = _rated_movies(titles).filter("num_votes > 0")
    output_cols = ["tconst", "primary_title", "average_rating", "num_votes"]
    movies_df, metrics = checkpoint_with_metrics(
        movies_df.select(*output_cols, "genres"), mean=F.avg("average_rating")
    )
    votes = F.col("num_votes").cast("double")
    rating = F.col("average_rating").cast("double")
    score = (votes * rating + prior_votes * F.lit(metrics["mean"])) / (
        votes + prior_votes
    )
    scored_df = movies_df.select(_explode_genres(), *output_cols, score.alias("score"))
    charts_df = top_n_per_group(
        scored_df, ["genre"], [F.desc("score"), "tconst"], top_n, rank="chart_rank"
    )
    return charts_df.select("genre", "chart_rank", *output_cols, "score")


def genre_share_by_decade(titles: DataFrame) -> DataFrame:
    """Return each genre's share of titles and rank per decade, along with its share in the previous decade."""
    # Add a null genre to every title to compute the decade totals in the same pass.
    genre_or_total = F.explode(
        F.array_append(F.array_distinct("genres"), F.lit(None).cast("string"))
    ).alias("genre")
    exploded_df = titles.filter(not_null("decade")).select("decade", genre_or_total)
    counts_df = checkpoint_dataframe(
        exploded_df.groupBy("decade", "genre").agg(row_count().alias("title_count"))
    )

    def lag_decade(column: str, *keys: str) -> Column:
        decade_window = Window.partitionBy(*keys).orderBy(
            F.col("decade").cast("bigint")
        )
        return F.max(column).over(decade_window.rangeBetween(-10, -10))

    totals_df = counts_df.filter("genre IS NULL").select(
        "decade",
        F.col("title_count").alias("titles"),
        lag_decade("title_count", "genre").alias("titles_before"),
    )
    genres_df = counts_df.filter(not_null("genre")).withColumn(
        "count_before", lag_decade("title_count", "genre")
    )
    return genres_df.join(totals_df, "decade").select(
        "decade",
        "genre",
        "title_count",
        F.expr("title_count / titles").alias("title_share"),
        F.rank()
        .over(Window.partitionBy("decade").orderBy(F.desc("title_count")))
        .alias("genre_rank"),
        F.expr("coalesce(count_before, 0) / titles_before").alias("previous_share"),
    )


def genre_pairs(titles: DataFrame) -> DataFrame:
    """Return the title count, mean rating and lift for each pair of co-occurring genres.

    Titles are pre-aggregated by genre set, so pairs are generated only once per distinct set.
    """
    genre_sets_df = (
        titles.filter("size(genres) > 0")
        .groupBy(F.sort_array(F.array_distinct("genres")).alias("genres"))
        .agg(row_count().alias("titles"), *rating_sums())
    )
    genre_sets_df, metrics = checkpoint_with_metrics(
        genre_sets_df, titles=F.sum("titles")
    )
    exploded_df = genre_sets_df.select(
        "*", F.posexplode("genres").alias("offset", "genre_a")
    )
    genre_counts_df = exploded_df.groupBy("genre_a").agg(
        F.sum("titles").cast("double").alias("titles_a")
    )
    pairs_df = (
        exploded_df.withColumn(
            "genre_b", F.expr("explode(slice(genres, offset + 2, size(genres)))")
        )
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum("titles").alias("title_count"),
            pooled_mean_rating().alias("avg_rating"),
        )
    )
    joined_df = pairs_df.join(genre_counts_df, "genre_a").join(
        genre_counts_df.toDF("genre_b", "titles_b"), "genre_b"
    )
    lift = (
        F.col("title_count").cast("double")
        * F.lit(metrics["titles"])
        / F.expr("titles_a * titles_b")
    )
    return joined_df.select(
        "genre_a", "genre_b", "title_count", lift.alias("lift"), "avg_rating"
    )


def runtime_rating_correlation(titles: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations between movie runtime and rating for each genre.

    Both use a frequency table keyed by genre, runtime and rating. Its size depends on the number of
    distinct values rather than movies, so no single task has to rank all of a genre's movies.
    """
    movies_df = _rated_movies(titles).filter(not_null("runtime_minutes"))
    points_df = movies_df.select(
        _explode_genres(),
        F.expr("double(runtime_minutes) AS x"),
        F.expr("double(average_rating) AS y"),
    )
    frequencies_df = points_df.groupBy("genre", "x", "y").agg(
        row_count().alias("movies")
    )
    genre_window = Window.partitionBy("genre")
    weight = F.col("movies")

    def center_on_mean(column: str) -> dict[str, Column]:
        total_count = F.sum(weight).over(genre_window)
        cumulative_count = F.sum(weight).over(genre_window.orderBy(column))
        tie_count = F.sum(weight).over(
            genre_window.orderBy(column).rangeBetween(
                Window.currentRow, Window.currentRow
            )
        )
        return {
            f"{column}_value": F.col(column)
            - F.sum(weight * F.col(column)).over(genre_window) / total_count,
            f"{column}_rank": cumulative_count - (tie_count + total_count) / 2,
        }

    def compute_correlation(suffix: str) -> Column:
        x, y = F.col(f"x_{suffix}"), F.col(f"y_{suffix}")
        denominator = F.sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
        return F.when(
            F.expr("min(x) < max(x) AND min(y) < max(y)"),
            F.try_divide(F.sum(weight * x * y), denominator),
        )

    return (
        frequencies_df.withColumns(center_on_mean("x") | center_on_mean("y"))
        .groupBy("genre")
        .agg(
            F.sum(weight).alias("movie_count"),
            compute_correlation("value").alias("linear_correlation"),
            compute_correlation("rank").alias("rank_correlation"),
        )
    )


def _rated_movies(titles: DataFrame) -> DataFrame:
    return titles.filter(F.col("title_type") == MOVIE_TYPE).filter(
        not_null("average_rating")
    )


def _explode_genres() -> Column:
    return F.explode(F.array_distinct("genres")).alias("genre")
