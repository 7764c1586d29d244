"""Movies that users have not rated, ranked by the rating expected from them.

Ratings are learned by matrix factorisation: every user and movie gets a few factors, and their
product says how far the user's rating of the movie should lie from the mean.  The factors of the
catalogue, which is capped in size, go to every task; users stay spread over the cluster, and each
user's best movies are selected in one matrix product per block of users.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.ranking import positions
from vigil.plans import current as cur
from vigil.sinks.store import new_run_dir, write_version

TOP = 10
RANK, PENALTY, ITERATIONS = 8, 0.3, 8
BLOCK_USERS = 256
HELD_OUT_OF = 10


@dataclass(frozen=True)
class Factors:
    """A fitted model; users and movies are numbered densely, as the fit needs small integers."""

    model: ALSModel
    mean: float


def numbered(ratings: DataFrame, table_dir: str) -> DataFrame:
    """Ratings (user_id, movie_id, rating) with dense numbers `user_no` and `movie_no`, as a written table."""
    for name in ("user", "movie"):
        ids = positions(ratings.select(f"{name}_id").distinct(), [], [F.col(f"{name}_id")], f"{name}_no")
        ratings = ratings.join(ids, f"{name}_id")
    return ratings.sparkSession.read.parquet(write_version(ratings, table_dir))


def fit(ratings: DataFrame) -> Factors:
    """Learn from the ratings of a numbered table that are numbers; there must be some."""
    known = ratings.where("rating IS NOT NULL AND NOT isnan(rating)")
    mean = known.agg(F.avg("rating")).first()[0]
    als = ALS(rank=RANK, regParam=PENALTY, maxIter=ITERATIONS, userCol="user_no", itemCol="movie_no", ratingCol="off", seed=1)
    return Factors(als.fit(known.select("user_no", "movie_no", (F.col("rating") - mean).cast("float").alias("off"))), mean)


def held_out_error(ratings: DataFrame) -> DataFrame:
    """(ratings, rmse, rmse_of_mean): errors on a random tenth, learned from the rest, and of always saying the mean."""
    part = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(HELD_OUT_OF))
    learned = fit(ratings.where(part != 0))
    rest = ratings.where(part == 0).where("rating IS NOT NULL AND NOT isnan(rating)")
    off = F.col("rating") - learned.mean
    guess = F.when(F.isnan("prediction"), 0.0).otherwise(F.col("prediction"))  # new users and movies get the mean
    return learned.model.transform(rest).agg(
        F.count("*").alias("ratings"), F.sqrt(F.avg((off - guess) ** 2)).alias("rmse"), F.sqrt(F.avg(off * off)).alias("rmse_of_mean")
    )


def _highest(scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, position from 0, column) of each row's `top` highest finite scores, ties to the smaller column.

    Only scores that reach a row's `top`-th highest are sorted, not the whole catalogue.
    """
    if scores.shape[1] > top:
        least = np.partition(scores, scores.shape[1] - top, axis=1)[:, -top, None]
        row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        row, column = np.nonzero(scores > -np.inf)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    position = np.arange(len(row)) - np.searchsorted(row, row)
    kept = position < top
    return row[kept], position[kept], column[kept]


def best_unrated(ratings: DataFrame, learned: Factors, movies: DataFrame, top: int = TOP) -> DataFrame:
    """(user_id, position, movie_id, predicted): each user's `top` catalogue movies without a rating by them.

    Movies that nobody rated are no candidates.  A user with fewer candidates gets them all.
    """
    ids = ratings.select("movie_id", F.col("movie_no").alias("id")).distinct()
    rated = learned.model.itemFactors.join(ids, "id").join(movies.select("movie_id"), "movie_id").orderBy("movie_id").toPandas()  # capped with the catalogue
    movie_ids, numbers = rated["movie_id"].to_numpy(np.int64), rated["id"].to_numpy(np.int64)
    factors, mean = np.array(rated["features"].tolist(), np.float32).reshape(-1, RANK), learned.mean
    at = np.full(int(numbers.max(initial=0)) + 1, -1)
    at[numbers] = np.arange(len(numbers))

    def select(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for start in range(0, len(part), BLOCK_USERS):
                users = part.iloc[start : start + BLOCK_USERS]
                scores = np.array(users["features"].tolist(), np.float32) @ factors.T
                for row, seen in enumerate(users["seen"]):
                    known = at[seen[seen < len(at)]]
                    scores[row, known[known >= 0]] = -np.inf
                row, position, chosen = _highest(scores, top)
                yield pd.DataFrame({"user_id": users["user_id"].to_numpy()[row], "position": position + 1, "movie_id": movie_ids[chosen], "predicted": mean + scores[row, chosen].astype(float)})

    seen = ratings.groupBy("user_id", F.col("user_no").alias("id")).agg(F.collect_set("movie_no").alias("seen"))  # no more than there are movies
    return learned.model.userFactors.join(seen, "id").mapInPandas(select, "user_id long, position int, movie_id long, predicted double")


def movie_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten movies for every user with a rating.  The held-out error is written beside them as `held_out_error`."""
    out_dir = new_run_dir(spark, "movie_recommendations")
    ratings = numbered(cur.ratings_current(spark, root).select("user_id", "movie_id", "rating"), f"{out_dir}/ratings")
    write_version(held_out_error(ratings), f"{out_dir}/held_out_error")
    path = write_version(best_unrated(ratings, fit(ratings), cur.movies(spark, root)), f"{out_dir}/recommendations")
    return spark.read.parquet(path)
