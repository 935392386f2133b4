"""Independent SQL (DuckDB dialect) for the interaction table and what is
derived from it."""

from reelflow.plans.log_sql import EVENTS_CTE
from reelflow.plans.lookup_sql import CATALOG_CTE

# Recent watch and rating events, the common subset and the merged table M.
INTERACTIONS_CTE = EVENTS_CTE + ",\n" + CATALOG_CTE + """,
activity AS (
  SELECT 'watch' AS kind, kafka_partition, seq, ts, user_id, movie_id, minute_watched AS value FROM watches
  UNION ALL
  SELECT 'rating' AS kind, kafka_partition, seq, ts, user_id, movie_id, rating AS value FROM ratings
),
recent AS (SELECT * FROM activity WHERE ts >= TIMESTAMP '2025-02-01 00:00:00'),
common_users AS (
  SELECT user_id FROM recent WHERE user_id IS NOT NULL GROUP BY user_id
  HAVING count(*) FILTER (WHERE kind = 'watch') > 0 AND count(*) FILTER (WHERE kind = 'rating') > 0
),
common_movies AS (
  SELECT movie_id FROM recent WHERE movie_id IS NOT NULL GROUP BY movie_id
  HAVING count(*) FILTER (WHERE kind = 'watch') > 0 AND count(*) FILTER (WHERE kind = 'rating') > 0
),
common AS (
  SELECT * FROM recent
  WHERE user_id IN (SELECT user_id FROM common_users)
    AND movie_id IN (SELECT movie_id FROM common_movies)
),
m AS (
  SELECT r.kafka_partition, r.seq, r.ts, r.user_id, r.movie_id, r.value AS rating,
         u.age, u.occupation, u.gender, c.title, c.imdb_id, c.tmdb_id, c.adult,
         c.release_date, c.revenue, c.runtime, c.vote_average, c.vote_count, c.genres
  FROM common r JOIN users u ON r.user_id = u.user_id JOIN catalog c ON r.movie_id = c.movie_id
  WHERE r.kind = 'rating'
),
latest AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT user_id, movie_id, rating,
           row_number() OVER (PARTITION BY user_id, movie_id
                              ORDER BY ts DESC, kafka_partition DESC, seq DESC) AS rn
    FROM m WHERE rating IS NOT NULL)
  WHERE rn = 1
)"""

FILTER_RECENT_SQL = "WITH " + INTERACTIONS_CTE + "\nSELECT * FROM recent"
COMMON_ENTITIES_SQL = "WITH " + INTERACTIONS_CTE + "\nSELECT * FROM common"
MERGE_INTERACTIONS_SQL = "WITH " + INTERACTIONS_CTE + "\nSELECT * FROM m"
PREPARE_INTERACTIONS_SQL = MERGE_INTERACTIONS_SQL
