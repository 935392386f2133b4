"""Aggregates over the interaction table M (and its latest ratings R).

All are hash aggregates with a map-side partial phase, so a hot user or
movie is pre-combined in every task before its rows meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.functions.rows import attach_row

EVENT_ORDER = ("ts", "kafka_partition", "seq")


def event_order() -> Column:
    """The total order of events: time, then partition, then offset."""
    return F.struct(*[F.col(c) for c in EVENT_ORDER])


def latest_ratings(m: DataFrame) -> DataFrame:
    """R: the last non-null rating per (user, movie) by event order."""
    return (m.where(F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", event_order()).alias("rating")))


def rating_matrix(r: DataFrame, movies: DataFrame) -> DataFrame:
    """Users by movies as one sparse vector per user: ``size`` (number of
    movies), ``indices`` of the movies with a rating, ascending, and their
    ``values``; everywhere else the matrix holds 0. ``movies`` gives each
    movie_id its ``index``, so any number of movies fits."""
    size = movies.agg(F.count(F.lit(1)).alias("size"))
    cells = F.sort_array(F.collect_list(F.struct("index", "rating")))
    rows = r.join(movies, "movie_id").groupBy("user_id").agg(cells.alias("cells"))
    return attach_row(rows, size).select(
        "user_id", "size", F.col("cells.index").alias("indices"),
        F.col("cells.rating").alias("values"))


def item_features(m: DataFrame,
                  genres: tuple[str, ...] = config.CONFIGURED_GENRES) -> DataFrame:
    """Per movie of M, the configured genres of its last row, distinct and
    sorted."""
    allowed = F.array(*[F.lit(g) for g in genres])
    last = m.groupBy("movie_id").agg(F.max_by("genres", event_order()).alias("g"))
    return last.select(
        "movie_id",
        F.array_sort(F.array_distinct(F.array_intersect(
            F.coalesce(F.col("g"), F.array().cast("array<string>")),
            allowed))).alias("genres"))


def watched_items(r: DataFrame) -> DataFrame:
    """Per user of R, the movies whose latest rating is above zero."""
    return r.groupBy("user_id").agg(F.array_sort(F.collect_set(
        F.when(F.col("rating") > 0, F.col("movie_id")))).alias("items"))


def user_demographics(m: DataFrame) -> DataFrame:
    """Each user's first non-null age, gender and occupation."""
    def first_known(c):
        return F.min_by(c, F.when(F.col(c).isNotNull(), event_order())).alias(c)
    return m.groupBy("user_id").agg(first_known("age"), first_known("gender"),
                                    first_known("occupation"))


def dataset_summary(m: DataFrame) -> DataFrame:
    return m.agg(F.count(F.lit(1)).alias("total_ratings"),
                 F.countDistinct("user_id").alias("unique_users"),
                 F.countDistinct("movie_id").alias("unique_movies"),
                 F.avg("rating").alias("avg_rating"))


def user_genre_profile(m: DataFrame, min_rating: int = 5) -> DataFrame:
    """Per (user, genre), the distinct movies the user ever rated at least
    ``min_rating`` (re-ratings are not collapsed)."""
    liked = (m.where(F.col("rating") >= min_rating)
             .select("user_id", "movie_id",
                     F.explode(F.array_distinct("genres")).alias("genre"))
             .distinct())
    return liked.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("movie_count"))


def item_audience(m: DataFrame) -> DataFrame:
    """Per movie: rating rows, mean rater age, rows by gender and the first
    rater's age and gender."""
    first = F.min_by(F.struct("age", "gender"), event_order())
    return m.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.avg("age").alias("mean_age"),
        F.count_if(F.col("gender") == "M").alias("male_rows"),
        F.count_if(F.col("gender") == "F").alias("female_rows"),
        first.alias("_first")).select(
        "movie_id", "rating_rows", "mean_age", "male_rows", "female_rows",
        F.col("_first.age").alias("first_age"),
        F.col("_first.gender").alias("first_gender"))


def top_rated_items(m: DataFrame, n: int = config.TOP_N) -> DataFrame:
    """The n best-voted movies of M: vote average, then vote count, both
    descending with nulls last, then movie id. A global top-n: each task
    keeps its own n best before one small merge."""
    movies = m.groupBy("movie_id").agg(F.first("vote_average").alias("vote_average"),
                                       F.first("vote_count").alias("vote_count"))
    order = [F.col("vote_average").desc_nulls_last(),
             F.col("vote_count").desc_nulls_last(), F.col("movie_id").asc()]
    top = movies.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "movie_id", "vote_average", "vote_count")
