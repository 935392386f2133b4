"""User and movie similarity as sparse edge tables ``(id, neighbor, sim)``.

Only pairs that share a rated movie (users) or a genre (movies) are built;
absent pairs mean 0. Pairs of users arise where their ratings are multiplied,
block by block (see :mod:`reelflow.operators.vectors`), and are never shuffled.
Pairs of movies come from a join on their genre sets, salted for hot sets
(see :mod:`reelflow.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators import vectors
from reelflow.operators.skew import global_positions, hot_keys, salted_join
from reelflow.session import cut_lineage

HOT_RATERS = 5_000
SALTS = 64


def user_vectors(r: DataFrame) -> DataFrame:
    """Latest ratings above 0 as vector entries ``id, dim, weight, norm`` with ``movie_id``, stored.

    Norms cover all of a user's ratings. Movies are numbered to make them dimensions."""
    norms = r.groupBy("user_id").agg(
        F.sqrt(F.sum(F.col("rating").cast("double") ** 2)).alias("norm"))
    movies = global_positions(r.select("movie_id").distinct(), "movie_id", name="dim")
    return cut_lineage(r.where(F.col("rating") > 0).join(norms, "user_id").join(movies, "movie_id").select(
        F.col("user_id").alias("id"), "dim", F.col("rating").alias("weight"), "norm", "movie_id"))


def user_similarity(r: DataFrame, hot_threshold: int = HOT_RATERS,
                    salts: int = SALTS) -> DataFrame:
    """Cosine of latest-rating vectors, no centring; ``user_id,
    neighbor_id, sim`` for ordered pairs of distinct users with sim > 0.

    A task multiplies about ``salts`` times ``hot_threshold`` ratings with as
    many others, so a movie with more raters is spread over several tasks.
    """
    entries = user_vectors(r)
    return vectors.similar(entries, entries, block_entries=salts * hot_threshold).select(
        F.col("id").alias("user_id"), "neighbor_id", "sim")


def nearest_users(entries: DataFrame, k: int, who: DataFrame | None = None) -> DataFrame:
    """The first ``k`` neighbours of every user of ``entries`` (see :func:`user_vectors`), or
    of those in ``who``, and some later ones, as ``user_id, neighbor_id, sim, related``. The
    sum of ``related`` over a user's rows is the number of all their neighbours."""
    left = entries if who is None else entries.join(
        who.select(F.col("user_id").alias("id")), "id", "left_semi")
    return vectors.similar(left, entries, k).withColumnRenamed("id", "user_id")


def genre_sets(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Movies with a non-empty genre set keyed by the set (``movie_id,
    set_key``), and the cosine of every pair of distinct sets sharing a
    genre (``sa, sb, sim``, including a set with itself)."""
    f = features.where(F.size("genres") > 0).select(
        "movie_id", F.array_join("genres", "\u0001").alias("set_key"), "genres")
    sets = f.select("set_key", "genres").distinct()
    by_genre = sets.select("set_key", F.explode("genres").alias("g"))
    set_pairs = (by_genre.alias("x").join(by_genre.alias("y"), "g")
                 .select(F.col("x.set_key").alias("sa"),
                         F.col("y.set_key").alias("sb"))
                 .groupBy("sa", "sb").agg(F.count(F.lit(1)).alias("shared")))
    sizes = sets.select("set_key", F.size("genres").alias("n"))
    set_sims = (set_pairs
                .join(sizes.withColumnRenamed("set_key", "sa")
                      .withColumnRenamed("n", "na"), "sa")
                .join(sizes.withColumnRenamed("set_key", "sb")
                      .withColumnRenamed("n", "nb"), "sb")
                .select("sa", "sb", (F.col("shared") / F.sqrt(
                    F.col("na") * F.col("nb"))).alias("sim")))
    return f.select("movie_id", "set_key"), set_sims


def numbered_sets(features: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The distinct non-empty genre sets, numbered in the order of their highest movie id:
    ``set_id, n`` with the number of their movies; their vector entries for
    :func:`vectors.similar`, with squared norms; and ``movie_id, set_id`` of every movie."""
    f = features.where(F.size("genres") > 0).select(
        "movie_id", F.array_join("genres", "\u0001").alias("set_key"), "genres")
    sets = cut_lineage(global_positions(f.groupBy("set_key").agg(
        F.max("movie_id").alias("highest"), F.count(F.lit(1)).alias("n"), F.first("genres").alias("genres")),
        ["highest", "set_key"], name="set_id"))
    by_genre = sets.select(F.col("set_id").alias("id"), F.explode("genres").alias("genre"),
                           F.lit(1.0).alias("weight"), F.size("genres").cast("double").alias("norm"))
    genres = global_positions(by_genre.select("genre").distinct(), "genre", name="dim")
    return (sets.select("set_id", "n"), by_genre.join(genres, "genre").select("id", "dim", "weight", "norm"),
            f.join(sets.select("set_key", "set_id"), "set_key").select("movie_id", "set_id"))


def item_similarity(features: DataFrame, hot_threshold: int = HOT_RATERS,
                    salts: int = SALTS) -> DataFrame:
    """Cosine of binary genre vectors: shared genres over the root of the
    product of set sizes; ``movie_id, neighbor_id, sim`` for ordered pairs
    of distinct movies sharing a genre.

    Similarity depends only on the two genre sets, so it is computed once
    per pair of distinct sets and then expanded to the movies holding them.
    """
    movies, set_sims = genre_sets(features)
    left = movies.select("movie_id", F.col("set_key").alias("sa")).join(set_sims, "sa")
    right = movies.select(F.col("movie_id").alias("neighbor_id"),
                          F.col("set_key").alias("sb"))
    hot = hot_keys(right, "sb", hot_threshold)
    return (salted_join(left, right, "sb", "movie_id", hot, salts)
            .where(F.col("movie_id") != F.col("neighbor_id"))
            .select("movie_id", "neighbor_id", "sim"))


def ranked_neighbors(sim: DataFrame, id_col: str = "user_id",
                     k: int | None = None) -> DataFrame:
    """Positions 1, 2, ... of each id's neighbours by sim rounded to 9
    places, descending, then neighbour id descending. With ``k`` only the
    first k; Spark then keeps a partial top-k per task before the shuffle."""
    rounded = F.round("sim", config.SIM_DECIMALS)
    w = Window.partitionBy(id_col).orderBy(rounded.desc(),
                                           F.col("neighbor_id").desc())
    out = sim.withColumn("sim", rounded).withColumn("rank", F.row_number().over(w))
    if k is not None:
        out = out.where(F.col("rank") <= k)
    return out.select(id_col, "rank", "neighbor_id", "sim")


def approx_user_neighbors(r: DataFrame, max_raters_per_item: int = 1_000,
                          max_neighbors: int = 50, seed: int = 17) -> DataFrame:
    """Approximate neighbour lists with bounded cost: each movie keeps at
    most ``max_raters_per_item`` raters (a repeatable hash sample), so no
    movie contributes more than that many squared pairs, and each user
    keeps ``max_neighbors`` neighbours. Norms still cover every rating."""
    norms = r.groupBy("user_id").agg(
        F.sqrt(F.sum(F.col("rating").cast("double") ** 2)).alias("norm"))
    pos = r.where(F.col("rating") > 0)
    pick = Window.partitionBy("movie_id").orderBy(
        F.xxhash64(F.lit(seed), F.col("user_id")), F.col("user_id"))
    sampled = (pos.withColumn("_k", F.row_number().over(pick))
               .where(F.col("_k") <= max_raters_per_item).drop("_k")
               .join(norms, "user_id"))
    a = sampled.select("movie_id", "user_id", F.col("rating").alias("ra"),
                       F.col("norm").alias("na"))
    b = sampled.select("movie_id", F.col("user_id").alias("neighbor_id"),
                       F.col("rating").alias("rb"), F.col("norm").alias("nb"))
    sims = (a.join(b, "movie_id").where(F.col("user_id") != F.col("neighbor_id"))
            .groupBy("user_id", "neighbor_id")
            .agg((F.sum(F.col("ra").cast("double") * F.col("rb"))
                  / (F.first("na") * F.first("nb"))).alias("sim")))
    return ranked_neighbors(sims, "user_id", max_neighbors)
