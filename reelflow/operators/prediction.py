"""Predicted ratings from what movies and users have in common with past ones.

A rating is expected to lie on a line over the catalog's vote average, moved by how far
the movie's and the user's known ratings lie off that expectation. An effect is the sum
of such differences over their number plus a constant, the strength, so that a few
ratings move little. Movies and users without ratings have no effect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.session import cut_lineage
from reelflow.sources import sinks

LOWEST, HIGHEST = 1, 5
STRENGTHS = (1.0, 3.0, 10.0, 30.0)


def _middle(mean: float | None) -> float:
    return (LOWEST + HIGHEST) / 2 if mean is None else mean


@dataclass(frozen=True)
class RatingModel:
    """``movies`` (movie_id, movie_effects) and ``users`` (user_id, user_effects) hold an
    effect for each of ``strengths``."""

    mean: float | None
    slope: float
    intercept: float
    strengths: tuple[float, ...]
    movies: DataFrame
    users: DataFrame

    def line(self) -> Column:
        return F.coalesce(self.intercept + self.slope * F.col("vote_average"), F.lit(_middle(self.mean)))

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` (user_id, movie_id, vote_average, ...) with ``predictions``, one for
        each strength, none of them null."""
        effect = lambda name, i: F.coalesce(F.get(name, F.lit(i)), F.lit(0.0))
        expected = F.array(*(
            F.greatest(F.lit(float(LOWEST)), F.least(F.lit(float(HIGHEST)), (
                self.line() + effect("movie_effects", i) + effect("user_effects", i))))
            for i in range(len(self.strengths))))
        return (rows.join(self.movies, "movie_id", "left").join(self.users, "user_id", "left")
                .select(*rows.columns, expected.alias("predictions")))

    def only(self, strength: float) -> RatingModel:
        """The same model with one strength."""
        i = self.strengths.index(strength)
        one = lambda table, key, name: table.select(key, F.array(F.get(name, F.lit(i))).alias(name))
        return RatingModel(self.mean, self.slope, self.intercept, (strength,),
                           one(self.movies, "movie_id", "movie_effects"),
                           one(self.users, "user_id", "user_effects"))

    def save(self, path: str) -> None:
        sinks.write_table(self.movies, f"{path}/movies")
        sinks.write_table(self.users, f"{path}/users")
        line = [(self.mean, self.slope, self.intercept, list(self.strengths))]
        sinks.write_table(self.movies.sparkSession.createDataFrame(
            line, "mean double, slope double, intercept double, strengths array<double>").coalesce(1), f"{path}/line")


def load(spark: SparkSession, path: str) -> RatingModel:
    line = spark.read.parquet(f"{path}/line").first()
    return RatingModel(line.mean, line.slope, line.intercept, tuple(line.strengths),
                       spark.read.parquet(f"{path}/movies"), spark.read.parquet(f"{path}/users"))


def on_scale(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("rating").between(LOWEST, HIGHEST))


def fit(rows: DataFrame, strengths: tuple[float, ...] = STRENGTHS) -> RatingModel:
    """Learn from ``rows`` (user_id, movie_id, vote_average, rating); ratings off the scale
    are left out. Every strength is fitted in the same two passes."""
    rows = on_scale(rows).withColumn("rating", F.col("rating").cast("double"))
    found = rows.agg(F.avg("rating").alias("mean"), F.regr_slope("rating", "vote_average").alias("slope"),
                     F.regr_intercept("rating", "vote_average").alias("intercept")).first()
    sloped = found.slope is not None and found.intercept is not None
    slope, intercept = (found.slope, found.intercept) if sloped else (0.0, _middle(found.mean))
    base = RatingModel(found.mean, slope, intercept, strengths, None, None)
    off = rows.select("user_id", "movie_id", (F.col("rating") - base.line()).alias("off"))
    movies = cut_lineage(off.groupBy("movie_id").agg(F.sum("off").alias("total"), F.count("*").alias("n")).select(
        "movie_id", F.array(*(F.col("total") / (F.col("n") + s) for s in strengths)).alias("movie_effects")))
    left = lambda i: F.sum(F.col("off") - F.get("movie_effects", F.lit(i)))
    users = cut_lineage(off.join(movies, "movie_id").groupBy("user_id").agg(F.array(*(
        left(i) / (F.count("*") + s) for i, s in enumerate(strengths))).alias("user_effects")))
    return RatingModel(found.mean, slope, intercept, strengths, movies, users)


def best_strength(model: RatingModel, rows: DataFrame) -> float:
    """The strength with the smallest squared error on ``rows``; without rows the first."""
    errors = model.predict(on_scale(rows)).agg(*(
        F.avg((F.get("predictions", F.lit(i)) - F.col("rating")) ** 2).alias(f"e{i}")
        for i in range(len(model.strengths)))).first()
    return min(zip([e if e is not None else 0.0 for e in errors], model.strengths))[1]
