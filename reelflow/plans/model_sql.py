"""Independent SQL (DuckDB dialect) for the aggregates over M and R."""

from reelflow.plans.interaction_sql import INTERACTIONS_CTE

_W = "WITH " + INTERACTIONS_CTE + "\n"

LATEST_RATINGS_SQL = _W + "SELECT * FROM latest"

ITEM_FEATURES_SQL = _W + """
SELECT movie_id, list_sort(list_distinct(list_filter(genres, lambda g: g IN (
  'Action', 'Adventure', 'Animation', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Family',
  'Fantasy', 'Foreign', 'History', 'Horror', 'Music', 'Mystery', 'Romance', 'Science Fiction',
  'TV Movie', 'Thriller', 'War', 'Western')))) AS genres
FROM (SELECT movie_id, genres, row_number() OVER (PARTITION BY movie_id
        ORDER BY ts DESC, kafka_partition DESC, seq DESC) AS rn FROM m)
WHERE rn = 1"""

WATCHED_ITEMS_SQL = _W + """
SELECT user_id, coalesce(list_sort(list(DISTINCT movie_id) FILTER (WHERE rating > 0)), []) AS items
FROM latest GROUP BY user_id"""

USER_DEMOGRAPHICS_SQL = _W + """
SELECT user_id,
       arg_min(age, (ts, kafka_partition, seq)) FILTER (WHERE age IS NOT NULL) AS age,
       arg_min(gender, (ts, kafka_partition, seq)) FILTER (WHERE gender IS NOT NULL) AS gender,
       arg_min(occupation, (ts, kafka_partition, seq)) FILTER (WHERE occupation IS NOT NULL) AS occupation
FROM m GROUP BY user_id"""

DATASET_SUMMARY_SQL = _W + """
SELECT count(*) AS total_ratings, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT movie_id) AS unique_movies, avg(rating) AS avg_rating FROM m"""

USER_GENRE_PROFILE_SQL = _W + """
SELECT user_id, genre, count(DISTINCT movie_id) AS movie_count
FROM (SELECT user_id, movie_id, unnest(genres) AS genre FROM m WHERE rating >= 5)
GROUP BY user_id, genre"""

ITEM_AUDIENCE_SQL = _W + """
SELECT movie_id, count(*) AS rating_rows, avg(age) AS mean_age,
       count(*) FILTER (WHERE gender = 'M') AS male_rows,
       count(*) FILTER (WHERE gender = 'F') AS female_rows,
       arg_min_null(age, (ts, kafka_partition, seq)) AS first_age,
       arg_min_null(gender, (ts, kafka_partition, seq)) AS first_gender
FROM m GROUP BY movie_id"""

TOP_RATED_ITEMS_SQL = _W + """
SELECT CAST(row_number() OVER (ORDER BY vote_average DESC NULLS LAST, vote_count DESC NULLS LAST,
       movie_id) AS INTEGER) AS rank, movie_id, vote_average, vote_count
FROM (SELECT DISTINCT movie_id, vote_average, vote_count FROM m)
ORDER BY rank LIMIT 20"""

# Cosine similarity of latest-rating vectors for users sharing a movie.
USER_SIM_CTE = INTERACTIONS_CTE + """,
norms AS (SELECT user_id, sqrt(sum(rating * rating)) AS norm FROM latest GROUP BY user_id),
user_sim AS (
  SELECT a.user_id, b.user_id AS neighbor_id,
         sum(a.rating * b.rating) / (any_value(na.norm) * any_value(nb.norm)) AS sim
  FROM latest a JOIN latest b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
  JOIN norms na ON na.user_id = a.user_id JOIN norms nb ON nb.user_id = b.user_id
  WHERE a.rating > 0 AND b.rating > 0
  GROUP BY a.user_id, b.user_id
)"""

USER_SIMILARITY_SQL = "WITH " + USER_SIM_CTE + "\nSELECT * FROM user_sim WHERE sim > 0"

NEAREST_NEIGHBORS_SQL = "WITH " + USER_SIM_CTE + """
SELECT user_id, rank, neighbor_id, sim FROM (
  SELECT user_id, neighbor_id, round(sim, 9) AS sim,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(sim, 9) DESC,
                                 neighbor_id DESC) AS INTEGER) AS rank
  FROM user_sim WHERE sim > 0)
WHERE rank <= 20"""

ITEM_SIM_CTE = "WITH " + INTERACTIONS_CTE + ",\nfeatures AS (" + \
    ITEM_FEATURES_SQL[len(_W):] + """),
item_sim AS (
  SELECT a.movie_id, b.movie_id AS neighbor_id,
         len(list_intersect(a.genres, b.genres)) / sqrt(len(a.genres) * len(b.genres)) AS sim
  FROM features a JOIN features b ON a.movie_id <> b.movie_id
  WHERE len(a.genres) > 0 AND len(b.genres) > 0
)"""

ITEM_SIMILARITY_SQL = ITEM_SIM_CTE + "\nSELECT * FROM item_sim WHERE sim > 0"

TRAIN_SIMILARITY_MODEL_SQL = USER_SIM_CTE + """,
""" + ITEM_SIM_CTE[len("WITH " + INTERACTIONS_CTE + ",\n"):] + """
SELECT 'user' AS kind, CAST(user_id AS VARCHAR) AS id, CAST(neighbor_id AS VARCHAR) AS neighbor_id,
       sim FROM user_sim WHERE sim > 0
UNION ALL
SELECT 'item', movie_id, neighbor_id, sim FROM item_sim WHERE sim > 0"""
TRAIN_SIMILARITY_MODEL_SQL = "WITH " + TRAIN_SIMILARITY_MODEL_SQL

# Every other user of R in walk order: similarity (9 places, 0 when absent)
# descending, then id descending. Pairs all users, so it suits small checks.
_WALK_CTE = USER_SIM_CTE + """,
r_users AS (SELECT DISTINCT user_id FROM latest),
walk AS (
  SELECT u.user_id, v.user_id AS nb,
         row_number() OVER (PARTITION BY u.user_id
                            ORDER BY coalesce(round(s.sim, 9), 0) DESC, v.user_id DESC) AS p
  FROM r_users u JOIN r_users v ON u.user_id <> v.user_id
  LEFT JOIN user_sim s ON s.user_id = u.user_id AND s.neighbor_id = v.user_id
)"""

RECOMMEND_USER_BASED_SQL = "WITH " + _WALK_CTE + """,
cand AS (
  SELECT w.user_id, l.movie_id, w.p FROM walk w JOIN latest l ON l.user_id = w.nb AND l.rating = 5
  WHERE NOT EXISTS (SELECT 1 FROM latest x WHERE x.user_id = w.user_id
                    AND x.movie_id = l.movie_id AND x.rating > 0)),
firsts AS (SELECT user_id, movie_id, min(p) AS first FROM cand GROUP BY ALL),
cut AS (SELECT user_id, first AS cutoff FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first, movie_id) AS k
          FROM firsts) WHERE k = 20),
scores AS (SELECT c.user_id, c.movie_id, round(sum(1.0 / (1 + c.p)), 9) AS score,
                  min(c.p) AS first
           FROM cand c LEFT JOIN cut USING (user_id)
           WHERE cut.cutoff IS NULL OR c.p <= cut.cutoff GROUP BY ALL)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, first, movie_id) AS rank
  FROM scores) WHERE rank <= 20"""

RECOMMEND_USER_BASED_WITH_SEEN_SQL = "WITH " + _WALK_CTE + """,
firsts AS (
  SELECT w.user_id, l.movie_id, min(w.p) AS first
  FROM walk w JOIN latest l ON l.user_id = w.nb AND l.rating > 0 GROUP BY ALL)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, CAST(first AS INTEGER) AS first_position
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first, movie_id) AS rank
      FROM firsts) WHERE rank <= 20"""

_ITEM_WALK = ITEM_SIM_CTE + """,
seeds AS (SELECT user_id, min(movie_id) AS seed FROM latest WHERE rating >= {min_rating}
          GROUP BY user_id),
scored AS (
  SELECT s.user_id, f.movie_id, s.seed AS seed_movie_id, coalesce(round(i.sim, 9), 0) AS score
  FROM seeds s JOIN features f ON true
  LEFT JOIN item_sim i ON i.movie_id = s.seed AND i.neighbor_id = f.movie_id
  WHERE {keep})
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, seed_movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id DESC) AS rank
  FROM scored) WHERE rank <= 20"""

RECOMMEND_ITEM_BASED_SQL = _ITEM_WALK.replace("{min_rating}", "4").replace(
    "{keep}", "NOT EXISTS (SELECT 1 FROM latest x WHERE x.user_id = s.user_id "
              "AND x.movie_id = f.movie_id AND x.rating > 0)")
RECOMMEND_ITEM_BASED_WITH_SEEN_SQL = _ITEM_WALK.replace("{min_rating}", "1").replace(
    "{keep}", "true")
