"""Replies of the movie and user lookup services: validation, flattening
and the clean movie and user dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions import json as J
from reelflow.functions.text import strip_ws

MOVIE_REQUIRED = ("id", "title", "genres")
USER_REQUIRED = ("user_id",)

CATALOG_TEXT_KEYS = ("id", "tmdb_id", "imdb_id", "title", "original_title",
                     "adult", "belongs_to_collection", "budget", "genres",
                     "homepage", "original_language", "overview",
                     "popularity", "poster_path", "production_companies",
                     "production_countries", "release_date", "revenue",
                     "runtime", "spoken_languages", "status", "vote_average",
                     "vote_count")
CATALOG_LIST_KEYS = ("genres", "production_companies", "production_countries",
                     "spoken_languages")
USER_TEXT_KEYS = ("user_id", "age", "occupation", "gender")


def reply_validity(fetches: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Add ``is_valid`` and ``reason`` ('no_reply', 'http_error',
    'not_json', 'not_object', 'missing_keys') to fetch rows."""
    J.allow_repeated_keys(fetches.sparkSession)
    v = J.parsed(F.col("body"))
    reason = (F.when(F.col("status_code").isNull(), F.lit("no_reply"))
              .when(F.col("status_code") != 200, F.lit("http_error"))
              .when(v.isNull(), F.lit("not_json"))
              .when(J.kind(v) != "OBJECT", F.lit("not_object"))
              .when(~J.has_keys(F.col("body"), required), F.lit("missing_keys")))
    return (fetches.withColumn("reason", reason)
            .withColumn("is_valid", F.col("reason").isNull()))


def classify_replies(movie_fetches: DataFrame,
                     user_fetches: DataFrame) -> DataFrame:
    """Both services' replies as ``source, key, fetched_at, status_code,
    is_valid, reason``."""
    movies = reply_validity(movie_fetches, MOVIE_REQUIRED).select(
        F.lit("movie").alias("source"), F.col("movie_id").alias("key"),
        "fetched_at", "status_code", "is_valid", "reason")
    users = reply_validity(user_fetches, USER_REQUIRED).select(
        F.lit("user").alias("source"),
        F.col("user_id").cast("string").alias("key"),
        "fetched_at", "status_code", "is_valid", "reason")
    return movies.unionByName(users)


def usable(fetches: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Fetch rows whose reply counts. The status test is stated on its own
    so that it reaches the Parquet scan."""
    ok = fetches.where(F.col("status_code") == 200)
    return reply_validity(ok, required).where("is_valid").drop("is_valid", "reason")


def _texts(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One JSON parse per body: the text of each key as ``t_<key>`` and its
    JSON kind as ``k_<key>``."""
    v = J.parsed(F.col("body"))
    tupled = F.json_tuple(F.col("body"), *keys).alias(*[f"_{k}" for k in keys])
    kinds = [J.kind(F.col("_v"), k).alias(f"k_{k}") for k in keys]
    texts = [F.when(F.col(f"k_{k}") == "NUMBER", J.number_text(F.col("body"), k, F.col(f"_{k}")))
             .otherwise(F.col(f"_{k}")).alias(f"t_{k}") for k in keys]
    return (df.withColumn("_v", v).select("*", tupled, *kinds)
            .select(*df.columns, *texts, *(f"k_{k}" for k in keys)))


def flatten_catalog(movie_fetches: DataFrame) -> DataFrame:
    """One row of text columns per usable movie reply; list names joined
    with '|' and the collection's name lifted out."""
    d = _texts(usable(movie_fetches, MOVIE_REQUIRED), CATALOG_TEXT_KEYS)
    cols = [F.col("movie_id"), F.col("fetched_at")]
    for k in CATALOG_TEXT_KEYS:
        text, kd = F.col(f"t_{k}"), F.col(f"k_{k}")
        if k in CATALOG_LIST_KEYS:
            joined = F.array_join(J.list_names(text), "|")
            c = F.when((kd == "ARRAY") & (joined != ""), joined)
        elif k == "belongs_to_collection":
            c = F.when(kd == "OBJECT", F.get_json_object(text, "$.name"))
        else:
            c = J.python_text(text, kd)
        cols.append(c.alias(k))
    return d.select(*cols)


def flatten_users(user_fetches: DataFrame) -> DataFrame:
    """One row per usable user reply: body fields as text."""
    d = _texts(usable(user_fetches, USER_REQUIRED), USER_TEXT_KEYS)
    out = [F.col("user_id"), F.col("fetched_at")]
    for k in USER_TEXT_KEYS:
        c = J.python_text(F.col(f"t_{k}"), F.col(f"k_{k}"))
        out.append(c.alias("body_user_id" if k == "user_id" else k))
    return d.select(*out)


def _latest_per(df: DataFrame, key: str) -> DataFrame:
    """Keep the latest reply per key (ties: the larger body text).

    An aggregate rather than a window: ``max_by`` combines map-side, so a
    key looked up many times never gathers its rows in one task.
    """
    order = F.struct("fetched_at", "body")
    return (df.groupBy(key).agg(F.max_by(F.struct("*"), order).alias("r"))
            .select("r.*"))


def build_movie_catalog(movie_fetches: DataFrame) -> DataFrame:
    """The clean movie dimension, one typed row per body id."""
    keys = ("id", "title", "imdb_id", "tmdb_id", "adult", "release_date",
            "revenue", "runtime", "vote_average", "vote_count", "genres")
    d = _texts(usable(movie_fetches, MOVIE_REQUIRED).select("fetched_at", "body"),
               keys)
    d = d.where(F.col("t_id").isNotNull())
    t = {k: F.col(f"t_{k}") for k in keys}
    k = {x: F.col(f"k_{x}") for x in keys}
    date_text = F.when(k["release_date"] == "STRING", t["release_date"])
    latest = _latest_per(d.withColumnRenamed("t_id", "movie_id"), "movie_id")
    return latest.select(
        "movie_id",
        J.python_text(t["title"], k["title"]).alias("title"),
        J.python_text(t["imdb_id"], k["imdb_id"]).alias("imdb_id"),
        J.integer_value(t["tmdb_id"], k["tmdb_id"]).alias("tmdb_id"),
        F.when(k["adult"] == "BOOLEAN",
               (t["adult"] == "true").cast("int")).alias("adult"),
        F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
               F.try_to_date(date_text, "yyyy-MM-dd")).alias("release_date"),
        J.integer_value(t["revenue"], k["revenue"]).alias("revenue"),
        J.integer_value(t["runtime"], k["runtime"], "int").alias("runtime"),
        J.number_value(t["vote_average"], k["vote_average"]).alias("vote_average"),
        J.integer_value(t["vote_count"], k["vote_count"]).alias("vote_count"),
        F.when(k["genres"] == "ARRAY", J.list_names(t["genres"]))
        .otherwise(F.array().cast("array<string>")).alias("genres"),
    )


def build_user_table(user_fetches: DataFrame) -> DataFrame:
    """The user dimension, one typed row per requested user id."""
    keys = ("age", "occupation", "gender")
    d = _texts(usable(user_fetches, USER_REQUIRED)
               .select("user_id", "fetched_at", "body"), keys)
    latest = _latest_per(d, "user_id")
    age_t, age_k = F.col("t_age"), F.col("k_age")
    age = (F.when((age_k == "NUMBER") & age_t.rlike(J.INTEGER_TEXT_RE),
                  age_t.try_cast("int"))
           .when((age_k == "STRING") & age_t.rlike(r"^\d+$"),
                 age_t.try_cast("int")))

    def text(x):
        c = J.python_text(F.col(f"t_{x}"), F.col(f"k_{x}"))
        return F.when(c != "", c)

    return latest.select("user_id", age.alias("age"),
                         text("occupation").alias("occupation"),
                         text("gender").alias("gender"))


def age_bracket(age):
    """Age bracket label of an age column."""
    return (F.when(age.isNull() | (age < 0), F.lit("unknown"))
            .when(age < 18, F.lit("under_18"))
            .when(age < 25, F.lit("18_to_25"))
            .when(age < 35, F.lit("25_to_35"))
            .when(age < 50, F.lit("35_to_50"))
            .otherwise(F.lit("over_50")))


def enrichment_counts(classified: DataFrame) -> DataFrame:
    """Fetches, successes, errors and distinct keys per service; both
    services always present."""
    spark = classified.sparkSession
    per_key = (classified.groupBy("source", "key")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if("is_valid").alias("ok")))
    counts = per_key.groupBy("source").agg(
        F.sum("n").alias("fetches"), F.sum("ok").alias("successes"),
        F.count("key").alias("distinct_keys"),
        F.count_if(F.col("ok") > 0).alias("keys_ok"))
    sources = spark.createDataFrame([("movie",), ("user",)], "source string")
    out = sources.join(counts, "source", "left").na.fill(
        0, ["fetches", "successes", "distinct_keys", "keys_ok"])
    return out.select(
        "source", F.col("fetches").cast("bigint").alias("fetches"),
        F.col("successes").cast("bigint").alias("successes"),
        (F.col("fetches") - F.col("successes")).cast("bigint").alias("errors"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        F.col("keys_ok").cast("bigint").alias("keys_ok"))


def exported_user_ids(user_fetches: DataFrame) -> DataFrame:
    """``fetched_at, user_id_text`` for every usable user reply."""
    d = _texts(usable(user_fetches, USER_REQUIRED), ("user_id",))
    text = strip_ws(J.python_text(F.col("t_user_id"), F.col("k_user_id")))
    return d.select("fetched_at", text.alias("user_id_text")).where(
        F.col("user_id_text").isNotNull() & (F.col("user_id_text") != ""))


def genre_vocabulary(catalog: DataFrame) -> list[str]:
    """Distinct genre names of a catalog, sorted. They become columns, so they
    are as few as a table's columns can be."""
    names = catalog.select(F.explode("genres").alias("g")).where("g IS NOT NULL").distinct()
    return [r.g for r in names.orderBy("g").collect()]


def one_hot_genres(catalog: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One 0/1 column per genre name, in sorted order.

    Column names don't differ by case alone in most tables, so a name that repeats an
    earlier one in other case gets a number: ``Drama``, ``drama_2``.
    """
    taken = {"movie_id"}
    columns = []
    for genre in sorted(vocabulary):
        name, n = genre, 1
        while name.lower() in taken:
            n += 1
            name = f"{genre}_{n}"
        taken.add(name.lower())
        columns.append(F.array_contains("genres", genre).cast("int").alias(name))
    return catalog.select("movie_id", *columns)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are null in every row (one aggregate pass)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c)
                      for c in df.columns]).first()
    keep = [c for c in df.columns if counts[c] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])

