"""Top-N recommenders for every user at once.

User-based lists walk each user's neighbours in similarity order. The walk
is exact but bounded: candidates are gathered from the first K neighbours,
users whose list is already settled are finished, and K widens only for the
rest. Users that exhaust their positive neighbours continue into users of
zero similarity in descending id order, taken from a global numbering of
users in growing prefixes. Without a stored similarity table, the walk happens
where ratings are multiplied, so similar pairs are never stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators import vectors
from reelflow.operators.similarity import numbered_sets, ranked_neighbors, user_vectors
from reelflow.operators.skew import global_positions, hot_keys, salted_join
from reelflow.session import Parts, cut_lineage

FIRST_NEIGHBORS = 16
WIDEN = 4
SPARE_MOVIES = 4  # looked up beyond a list's length, as users have seen some
# A neighbour offering more movies than this is salted when joined: many
# users may have it among their first neighbours, so both sides are large.
HOT_OFFERS = 5_000
SALTS = 32


def _settled(cands: DataFrame) -> DataFrame:
    """Per user: distinct candidate movies found so far."""
    return (cands.groupBy("user_id", "movie_id").agg(F.min("p").alias("first"))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("found")))


def _walk_stored(users: DataFrame, sims: DataFrame, offers: DataFrame, hot: DataFrame, exclude: DataFrame | None,
                 top_n: int, positive: Parts, short: Parts) -> None:
    """The part of :func:`neighbor_walk` over similar users: adds candidates to ``positive``
    and users with fewer than ``top_n`` movies to ``short``."""
    n_pos = sims.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_pos"))
    pending = cut_lineage(users.join(n_pos, "user_id", "left")
                          .fillna(0, ["n_pos"]))

    def candidates(who: DataFrame, k: int) -> DataFrame:
        # The first step is for all users: tasks cut their rows to K before any shuffle.
        theirs = sims if k == FIRST_NEIGHBORS else sims.join(who.select("user_id"), "user_id", "left_semi")
        nb = ranked_neighbors(theirs, "user_id", k)
        c = salted_join(nb, offers, "neighbor_id", "user_id", hot, SALTS).select(
            "user_id", "movie_id", F.col("rank").cast("long").alias("p"))
        if exclude is not None:
            c = c.join(exclude, ["user_id", "movie_id"], "left_anti")
        return c

    k = FIRST_NEIGHBORS
    while True:
        c = cut_lineage(candidates(pending, k))
        status = (pending.join(_settled(c), "user_id", "left")
                  .fillna(0, ["found"]))
        status = cut_lineage(status)
        finished = status.where((F.col("found") >= top_n) | (F.col("n_pos") <= k))
        positive.add(c.join(finished.select("user_id"), "user_id", "left_semi"))
        rest = status.where((F.col("found") < top_n) & (F.col("n_pos") > k))
        short.add(status.where((F.col("found") < top_n) & (F.col("n_pos") <= k))
                  .select("user_id", "n_pos", "found"))
        if rest.isEmpty():
            break
        pending = cut_lineage(rest.select("user_id", "n_pos"))
        k *= WIDEN


def neighbor_walk(r: DataFrame, sims: DataFrame | None, items_of: DataFrame,
                  exclude: DataFrame | None, top_n: int,
                  fill_zero: bool = True, every: bool = True) -> DataFrame:
    """Candidate rows ``user_id, movie_id, p`` for every user of ``r``.

    ``sims`` holds ``user_id, neighbor_id, sim`` (positive similarity), of
    which each step ranks only the first K for the users it still needs;
    without it, neighbours are found from the ratings ``r``;
    ``items_of`` maps ``neighbor_id`` to the ``movie_id`` it offers, one it
    rated above 0; ``exclude`` lists the ``user_id, movie_id`` pairs rated
    above 0 if they never count. Without ``every``, rows may lack a movie's
    later positions. Each
    user's rows reach at least the position where its ``top_n``-th distinct
    movie first appears, or cover the whole walk when there are fewer.
    """
    spark = r.sparkSession
    users = r.select("user_id").distinct()
    offers = items_of.select("neighbor_id", "movie_id")
    hot = hot_keys(offers, "neighbor_id", HOT_OFFERS)

    positive, short = Parts(spark), Parts(spark)
    if sims is None:
        entries = user_vectors(r)
        offered = offers.select(F.col("neighbor_id").alias("id"), "movie_id", F.lit(True).alias("offered")).distinct()
        marked = cut_lineage(entries.join(offered, ["id", "movie_id"], "left").fillna(False, ["offered"]))
        c, related = vectors.offers(marked, top_n, exclude is None, every)
        positive.add(c.join(entries.select("dim", "movie_id").distinct(), "dim").select(
            F.col("id").alias("user_id"), "movie_id", "p"))
        c = positive.read()
        short.add(users.join(related.select(F.col("id").alias("user_id"), F.col("related").alias("n_pos")), "user_id", "left")
                  .join(_settled(c), "user_id", "left").fillna(0, ["n_pos", "found"])
                  .where(F.col("found") < top_n).select("user_id", "n_pos", "found"))
    else:
        _walk_stored(users, sims, offers, hot, exclude, top_n, positive, short)
    found, short = positive.read(), short.read()
    if not fill_zero or short.isEmpty():
        return found
    order = cut_lineage(global_positions(users.withColumnRenamed(
        "user_id", "neighbor_id"), ["neighbor_id"], descending=True, name="g"))
    total = order.count()

    def similar_in(prefix: int) -> DataFrame:
        """Pairs of a pending user and a similar one among the first of the order."""
        if sims is not None:
            return sims.select("user_id", "neighbor_id")
        some = order.where(F.col("g") <= prefix).select(F.col("neighbor_id").alias("id"))
        mine = pending.select(F.col("user_id").alias("id"))
        return vectors.similar(entries.join(mine, "id", "left_semi"), entries.join(some, "id", "left_semi")).select(
            F.col("id").alias("user_id"), "neighbor_id")

    prefix = max(2 * top_n, 32)
    pending = short
    while True:
        walk = (pending.select("user_id", F.explode(F.sequence(
            F.lit(1), F.lit(min(prefix, total)).cast("long"))).alias("g"))
            .join(order, "g")
            .where(F.col("user_id") != F.col("neighbor_id"))
            .join(similar_in(prefix), ["user_id", "neighbor_id"], "left_anti")
            .join(pending.select("user_id", "n_pos"), "user_id"))
        walk = walk.withColumn("p", F.col("n_pos") + F.row_number().over(
            Window.partitionBy("user_id").orderBy("g")))
        c = salted_join(walk, offers, "neighbor_id", "user_id", hot, SALTS).select(
            "user_id", "movie_id", "p")
        if exclude is not None:
            c = c.join(exclude, ["user_id", "movie_id"], "left_anti")
        c = cut_lineage(c)
        both = Parts(spark)
        both.add(found.join(pending.select("user_id"), "user_id", "left_semi"))
        both.add(c)
        status = cut_lineage(pending.select("user_id", "n_pos").join(
            _settled(both.read()), "user_id", "left").fillna(0, ["found"]))
        done = status.where((F.col("found") >= top_n) | F.lit(prefix >= total))
        positive.add(c.join(done.select("user_id"), "user_id", "left_semi"))
        rest = status.where((F.col("found") < top_n) & F.lit(prefix < total))
        if rest.isEmpty():
            break
        pending = cut_lineage(rest.select("user_id", "n_pos"))
        prefix *= WIDEN
    return positive.read()


def _first_positions(cands: DataFrame) -> DataFrame:
    return cands.groupBy("user_id", "movie_id").agg(F.min("p").alias("first"))


def _cutoffs(firsts: DataFrame, top_n: int) -> DataFrame:
    """Per user, the ``top_n``-th smallest first position (null: fewer)."""
    w = Window.partitionBy("user_id").orderBy("first", "movie_id")
    return (firsts.withColumn("_k", F.row_number().over(w))
            .where(F.col("_k") == top_n)
            .select("user_id", F.col("first").alias("cutoff")))


def score_by_position(cands: DataFrame, top_n: int) -> DataFrame:
    """User-based ranking: each candidate position p up to the user's
    cutoff adds 1/(1+p); ties by first position, then movie id."""
    firsts = _first_positions(cands)
    cut = _cutoffs(firsts, top_n)
    within = (cands.join(cut, "user_id", "left")
              .where(F.col("cutoff").isNull() | (F.col("p") <= F.col("cutoff"))))
    scores = within.groupBy("user_id", "movie_id").agg(
        F.round(F.sum(1.0 / (1.0 + F.col("p"))), config.SIM_DECIMALS).alias("score"),
        F.min("p").alias("first"))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(),
                                              F.col("first"), F.col("movie_id"))
    return (scores.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top_n)
            .select("user_id", "rank", "movie_id", "score"))


def order_by_first(cands: DataFrame, top_n: int) -> DataFrame:
    """Neighbour-order ranking: first position, then movie id."""
    firsts = _first_positions(cands)
    w = Window.partitionBy("user_id").orderBy("first", "movie_id")
    return (firsts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top_n)
            .select("user_id", "rank", "movie_id",
                    F.col("first").cast("int").alias("first_position")))


def recommend_user_based(r: DataFrame, sims: DataFrame | None = None,
                         top_n: int = config.TOP_N,
                         fill_zero: bool = True) -> DataFrame:
    """Unseen movies that neighbours rated exactly 5, weighted by position."""
    if top_n <= 0:
        return r.sparkSession.createDataFrame(
            [], "user_id bigint, rank int, movie_id string, score double")
    five = r.where(F.col("rating") == 5).select(
        F.col("user_id").alias("neighbor_id"), "movie_id")
    seen = r.where(F.col("rating") > 0).select("user_id", "movie_id")
    cands = neighbor_walk(r, sims, five, seen, top_n, fill_zero)
    return score_by_position(cands, top_n)


def recommend_user_based_with_seen(r: DataFrame, sims: DataFrame | None = None,
                                   top_n: int = config.TOP_N) -> DataFrame:
    """Movies neighbours rated above 0, in neighbour order, seen kept."""
    if top_n <= 0:
        return r.sparkSession.createDataFrame(
            [], "user_id bigint, rank int, movie_id string, first_position int")
    rated = r.where(F.col("rating") > 0).select(
        F.col("user_id").alias("neighbor_id"), "movie_id")
    cands = neighbor_walk(r, sims, rated, None, top_n, every=False)
    return order_by_first(cands, top_n)


def seed_movies(r: DataFrame, min_rating: int) -> DataFrame:
    """Each user's seed: the smallest movie id rated at least ``min_rating``."""
    return (r.where(F.col("rating") >= min_rating).groupBy("user_id")
            .agg(F.min("movie_id").alias("seed")))


def _near_sets(wanted: DataFrame, sets: DataFrame, entries: DataFrame, movies: DataFrame,
               k: int) -> tuple[DataFrame, DataFrame]:
    """The k + 1 movies nearest to each genre set in ``wanted``, its own included, as ``set_id,
    movie_id, score``; and ``set_id, n_near``, the number of movies that share a genre with the
    set, or some number above k + 1."""
    others = vectors.similar(entries.join(wanted.select(F.col("set_id").alias("id")), "id", "left_semi"), entries, k,
                             squared=True)
    near = cut_lineage(others.select(F.col("id").alias("set_id"), F.col("neighbor_id").alias("other"), "sim", "related")
                       .unionByName(wanted.select("set_id", F.col("set_id").alias("other"), F.lit(1.0).alias("sim"),
                                                  F.lit(1).cast("long").alias("related"))))
    # With more than k other sets some may be missing here, but then their number alone is above k.
    sizes = near.join(sets.withColumnRenamed("set_id", "other"), "other").groupBy("set_id").agg(
        F.greatest(F.sum("n"), F.sum("related")).alias("n_near"))
    highest = Window.partitionBy("set_id").orderBy(F.col("movie_id").desc())
    offered = (movies.withColumn("_r", F.row_number().over(highest)).where(F.col("_r") <= k + 1)
               .select(F.col("set_id").alias("other"), "movie_id"))
    first = Window.partitionBy("set_id").orderBy(F.col("score").desc(), F.col("movie_id").desc())
    top = (near.join(offered, "other").select("set_id", "movie_id", F.round("sim", config.SIM_DECIMALS).alias("score"))
           .withColumn("_k", F.row_number().over(first)).where(F.col("_k") <= k + 1).drop("_k"))
    return cut_lineage(top), sizes


def item_walk(seeds: DataFrame, features: DataFrame, exclude: DataFrame | None,
              top_n: int) -> DataFrame:
    """Rank, per user, every movie of ``features`` by genre similarity to
    the user's seed (descending, ties by movie id descending), zeros
    included, skipping ``exclude`` pairs; keep ``top_n``.

    Similarity depends only on genre sets, so the nearest movies are found
    once for each set and serve all seeds that have it. Sets are numbered in
    the order of their highest movie id, so a set's first K movies lie in
    itself and its first K similar sets; other pairs of sets are never
    stored. K widens only for users still short; users whose seed runs out
    of positive neighbours continue into the zero-similarity movies in
    descending id order, read from a global numbering in growing prefixes.
    """
    sets, entries, movies = (cut_lineage(d) for d in numbered_sets(features))
    out, short = Parts(seeds.sparkSession), Parts(seeds.sparkSession)
    pending = cut_lineage(seeds.join(movies.withColumnRenamed("movie_id", "seed"), "seed", "left")
                          .select("user_id", "seed", "set_id"))
    k = top_n + SPARE_MOVIES
    while True:
        top, sizes = _near_sets(pending.where("set_id IS NOT NULL").select("set_id").distinct(), sets, entries, movies, k)
        c = pending.join(top, "set_id").where(F.col("movie_id") != F.col("seed")).select("user_id", "movie_id", "score")
        if exclude is not None:
            c = c.join(exclude, ["user_id", "movie_id"], "left_anti")
        c = cut_lineage(c)
        found = c.groupBy("user_id").agg(F.count(F.lit(1)).alias("found"))
        status = cut_lineage(pending.join(sizes, "set_id", "left").join(found, "user_id", "left")
                             .fillna(0, ["n_near", "found"]))
        enough, all_near = F.col("found") >= top_n, F.col("n_near") <= k + 1
        out.add(c.join(status.where(enough | all_near).select("user_id"), "user_id", "left_semi"))
        short.add(status.where(~enough & all_near).select("user_id", "seed", "found"))
        rest = status.where(~enough & ~all_near)
        if rest.isEmpty():
            break
        pending = cut_lineage(rest.select("user_id", "seed", "set_id"))
        k *= WIDEN
    short = short.read()
    if not short.isEmpty():
        order = cut_lineage(global_positions(features.select("movie_id", "genres"),
                                             "movie_id", descending=True, name="g"))
        total = order.count()
        prefix = max(2 * top_n, 32)
        pending = cut_lineage(short.join(features.select(F.col("movie_id").alias("seed"), F.col("genres").alias("liked")),
                                         "seed", "left"))
        while True:
            z = (pending.select("user_id", "seed", "liked", F.explode(F.sequence(
                F.lit(1), F.lit(min(prefix, total)).cast("long"))).alias("g"))
                .join(order, "g"))
            # Zero similarity: no shared genre with the seed, or the seed
            # itself (a movie is not its own neighbour).
            shares = F.coalesce(F.arrays_overlap("liked", "genres"), F.lit(False))
            z = z.where((F.col("movie_id") == F.col("seed")) | ~shares).select("user_id", "movie_id")
            if exclude is not None:
                z = z.join(exclude, ["user_id", "movie_id"], "left_anti")
            z = cut_lineage(z)
            status = cut_lineage(pending.join(
                z.groupBy("user_id").agg(F.count(F.lit(1)).alias("zeros")),
                "user_id", "left").fillna(0, ["zeros"]))
            enough = (F.col("found") + F.col("zeros") >= top_n) | F.lit(prefix >= total)
            done = status.where(enough)
            out.add(z.join(done.select("user_id"), "user_id", "left_semi").select(
                "user_id", "movie_id", F.lit(0.0).alias("score")))
            rest = status.where(~enough)
            if rest.isEmpty():
                break
            pending = cut_lineage(rest.select("user_id", "seed", "found", "liked"))
            prefix *= WIDEN
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(),
                                              F.col("movie_id").desc())
    return (out.read().withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top_n).join(seeds, "user_id")
            .select("user_id", "rank", "movie_id",
                    F.col("seed").alias("seed_movie_id"), "score"))


def recommend_item_based(r: DataFrame, features: DataFrame,
                         top_n: int = config.TOP_N) -> DataFrame:
    """Unseen movies nearest by genre to the user's seed (rated 4 or more)."""
    seen = r.where(F.col("rating") > 0).select("user_id", "movie_id")
    return item_walk(seed_movies(r, 4), features, seen, top_n)


def recommend_item_based_with_seen(r: DataFrame, features: DataFrame,
                                   top_n: int = config.TOP_N) -> DataFrame:
    """Movies nearest by genre to the seed (rated above 0), seen kept."""
    seeds = (r.where(F.col("rating") > 0).groupBy("user_id")
             .agg(F.min("movie_id").alias("seed")))
    return item_walk(seeds, features, None, top_n)


def recommend_popular(users: DataFrame, pool: list[str], seed: int = 42) -> DataFrame:
    """Every pool movie for every user, in a repeatable per-user shuffled
    order (a hash of seed, user and movie). The pool is the small top-rated
    list, so it travels as a literal array rather than a join."""
    if not pool:
        return users.sparkSession.createDataFrame(
            [], "user_id bigint, rank int, movie_id string")
    d = users.select("user_id", F.explode(F.array(*[F.lit(m) for m in pool]))
                     .alias("movie_id"))
    w = Window.partitionBy("user_id").orderBy(
        F.xxhash64(F.lit(seed), F.col("user_id"), F.col("movie_id")), "movie_id")
    return d.select("user_id", F.row_number().over(w).alias("rank"), "movie_id")


def _points(d: Column) -> Column:
    return (F.when(d.isNull(), F.lit(0)).when(d <= 5, F.lit(2))
            .when(d <= 10, F.lit(1)).otherwise(F.lit(0)))


def _hybrid_parts(m: DataFrame, min_rating: int):
    """Per-movie genre sets, each user's favourite set G, and the pairs of
    distinct (G, movie set) sharing a genre with match count and exact flag."""
    movie_genres = m.groupBy("movie_id").agg(
        F.array_sort(F.array_distinct(F.first("genres"))).alias("genres"))
    liked = (m.where(F.col("rating") >= min_rating).select("user_id", "movie_id")
             .distinct().join(movie_genres, "movie_id"))
    favs = (liked.groupBy("user_id")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("genres"))))
                 .alias("fav")).where(F.size("fav") > 0))
    fav_sets = favs.select("fav").distinct()
    movie_sets = movie_genres.select("genres").distinct()
    pairs = (fav_sets.select("fav", F.explode("fav").alias("g"))
             .join(movie_sets.select("genres", F.explode("genres").alias("g")), "g")
             .groupBy("fav", "genres").agg(F.count(F.lit(1)).alias("match_count")))
    pairs = pairs.withColumn("exact", F.size(F.array_except("fav", "genres")) == 0)
    return movie_genres, favs, pairs


def _demo_scores(cands: DataFrame, m: DataFrame) -> DataFrame:
    """``cands`` (movie_id, exact and ``who``, a struct of an age and a gender) with
    ``demo_score``."""
    first = F.min_by(F.struct("age", "gender"), F.struct("ts", "kafka_partition", "seq"))
    audience = m.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("age").alias("mean_age"),
        first.alias("first"))
    by_gender = m.groupBy("movie_id", "gender").agg(
        F.count(F.lit(1)).alias("gender_rows"))
    d = (cands.withColumn("u_gender", F.col("who.gender")).join(audience, "movie_id")
         .join(by_gender.withColumnRenamed("gender", "u_gender"), ["movie_id", "u_gender"], "left"))
    exact_score = (_points(F.abs(F.col("who.age") - F.col("first.age")))
                   + F.when(F.col("first.gender") == F.col("u_gender"), 3).otherwise(0))
    partial_score = (_points(F.abs(F.col("who.age") - F.col("mean_age")))
                     + 3.0 * F.coalesce(F.col("gender_rows"), F.lit(0)) / F.col("rows"))
    return d.select(*cands.columns, F.when(F.col("exact"), exact_score.cast("double"))
                    .otherwise(partial_score).alias("demo_score"))


def _with_who(users: DataFrame, demographics: DataFrame) -> DataFrame:
    """``users`` with ``who``, their age and gender; unknown ones are null inside it."""
    me = demographics.select("user_id", "age", "gender")
    return users.join(me, "user_id", "left").withColumn("who", F.struct("age", "gender")).drop("age", "gender")


_HYBRID_COLUMNS = ["user_id", "movie_id", "match_count", "exact", "demo_score"]


def hybrid_scores(m: DataFrame, demographics: DataFrame,
                  min_rating: int = 5) -> DataFrame:
    """Genre match and demographic closeness of every unseen candidate.

    The user's favourite genres G and each movie's genres are both sets of
    genre names, so match counts and exact flags are computed once per pair
    of distinct sets sharing a genre and then expanded to users and movies.
    """
    movie_genres, favs, pairs = _hybrid_parts(m, min_rating)
    cands = (favs.join(pairs, "fav").join(movie_genres, "genres")
             .select("user_id", "movie_id", F.col("match_count").cast("int").alias("match_count"), "exact")
             .join(m.select("user_id", "movie_id").distinct(),
                   ["user_id", "movie_id"], "left_anti"))
    return _demo_scores(_with_who(cands, demographics), m).select(*_HYBRID_COLUMNS)


def recommend_hybrid_top(m: DataFrame, demographics: DataFrame,
                         top_n: int = config.HYBRID_TOP_N, min_rating: int = 5) -> DataFrame:
    """The same ranking as :func:`recommend_hybrid` over
    :func:`hybrid_scores`, without expanding every candidate.

    Candidates fall into tiers by (exact, match count), known per pair of
    genre sets. Each user takes tiers in order until they hold ``top_n``
    plus the number of movies the user has rated (the most that can be
    excluded). Within a tier, demographics decide, and they depend on the
    user's age and gender alone. So the movies of each genre set are ranked
    once for every age and gender, and a user takes from each set of its
    tiers only as many of the first as could reach the list.
    """
    movie_genres, favs, pairs = _hybrid_parts(m, min_rating)
    set_sizes = movie_genres.groupBy("genres").agg(F.count(F.lit(1)).alias("n_movies"))
    tiers = (pairs.join(set_sizes, "genres")
             .groupBy("fav", "exact", "match_count").agg(F.sum("n_movies").alias("n")))
    rated = m.select("user_id", "movie_id").distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rated"))
    order = Window.partitionBy("user_id").orderBy(F.col("exact").desc(),
                                                  F.col("match_count").desc())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    need = (favs.join(rated, "user_id", "left").fillna(0, ["n_rated"])
            .join(tiers, "fav")
            .withColumn("_held", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .where(F.col("_held") < top_n + F.col("n_rated"))
            .select("user_id", "fav", "exact", "match_count",
                    (F.col("n_rated") + top_n).alias("depth")))
    group = ["genres", "exact", "who"]
    wanted = _with_who(need.join(pairs, ["fav", "exact", "match_count"]).select(
        "user_id", F.col("match_count").cast("int").alias("match_count"), "genres", "exact", "depth"), demographics)
    wanted = cut_lineage(wanted)
    deepest = wanted.groupBy(*group).agg(F.max("depth").alias("deepest"))
    best = Window.partitionBy(*group).orderBy(F.round("demo_score", config.SIM_DECIMALS).desc(), "movie_id")
    ranked = (_demo_scores(deepest.join(movie_genres, "genres"), m).withColumn("place", F.row_number().over(best))
              .where(F.col("place") <= F.col("deepest")).select(*group, "movie_id", "demo_score", "place"))
    cands = (wanted.join(ranked, group).where(F.col("place") <= F.col("depth")).select(*_HYBRID_COLUMNS)
             .join(m.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"], "left_anti"))
    return recommend_hybrid(cands, top_n)


def recommend_hybrid(scores: DataFrame, top_n: int = config.HYBRID_TOP_N) -> DataFrame:
    """Rank hybrid candidates by exact match, match count, demographic
    score, then movie id; keep ``top_n`` (a partial top-k per task)."""
    w = Window.partitionBy("user_id").orderBy(
        F.col("exact").desc(), F.col("match_count").desc(),
        F.round("demo_score", config.SIM_DECIMALS).desc(), F.col("movie_id"))
    return (scores.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top_n)
            .select("user_id", "rank", "movie_id", "match_count", "exact",
                    "demo_score"))


def with_fallback(primary: DataFrame, users: DataFrame, popular: DataFrame,
                  source: str) -> DataFrame:
    """``primary`` rows for users that have them; popular rows for every
    other user of ``users``."""
    missing = users.join(primary.select("user_id").distinct(), "user_id", "left_anti")
    fallback = popular.join(missing, "user_id", "left_semi")
    return (primary.select("user_id", "rank", "movie_id", F.lit(source).alias("source"))
            .unionByName(fallback.select("user_id", "rank", "movie_id",
                                         F.lit("popular").alias("source"))))


def exclude_seen(requests: DataFrame, seen: DataFrame, k: int = config.TOP_N) -> DataFrame:
    """Served lists without movies the user rated above 0, order kept, cut
    to k; one row per kept item."""
    items = requests.select("kafka_partition", "seq", "user_id",
                            F.posexplode("items").alias("pos", "movie_id"))
    kept = items.join(seen, ["user_id", "movie_id"], "left_anti")
    w = Window.partitionBy("kafka_partition", "seq").orderBy("pos")
    return (kept.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("kafka_partition", "seq", "user_id", "position", "movie_id"))


def serve_replies(requests: DataFrame, serving: DataFrame) -> DataFrame:
    """The service's reply to each request: the user's movie ids in rank
    order joined with ',' (empty when the user has none)."""
    lists = serving.groupBy("user_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "movie_id"))),
        lambda x: x["movie_id"]), ",").alias("reply"))
    d = requests.select("kafka_partition", "seq", "user_id").join(
        lists, "user_id", "left")
    reply = F.coalesce(F.col("reply"), F.lit(""))
    return d.select("kafka_partition", "seq", "user_id", reply.alias("reply"),
                    F.when(reply == "", 0).otherwise(F.size(F.split(reply, ",")))
                    .cast("int").alias("n_items"))
