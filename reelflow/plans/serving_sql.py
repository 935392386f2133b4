"""Independent SQL (DuckDB dialect) for hybrid scoring and served lists."""

from reelflow.plans.interaction_sql import INTERACTIONS_CTE

_PTS = ("CASE WHEN ({x}) IS NULL THEN 0 WHEN ({x}) <= 5 THEN 2 "
        "WHEN ({x}) <= 10 THEN 1 ELSE 0 END")

HYBRID_CTE = INTERACTIONS_CTE + f""",
mg AS (SELECT movie_id, list_sort(list_distinct(any_value(genres))) AS genres FROM m GROUP BY movie_id),
fav AS (
  SELECT user_id, list_sort(list_distinct(flatten(list(g.genres)))) AS fav
  FROM (SELECT DISTINCT user_id, movie_id FROM m WHERE rating >= 5) l JOIN mg g USING (movie_id)
  GROUP BY user_id HAVING len(list_distinct(flatten(list(g.genres)))) > 0
),
demo AS (
  SELECT user_id,
         arg_min(age, (ts, kafka_partition, seq)) FILTER (WHERE age IS NOT NULL) AS age,
         arg_min(gender, (ts, kafka_partition, seq)) FILTER (WHERE gender IS NOT NULL) AS gender
  FROM m GROUP BY user_id
),
aud AS (
  SELECT movie_id, count(*) AS n_rows, avg(age) AS mean_age,
         arg_min_null(age, (ts, kafka_partition, seq)) AS first_age,
         arg_min_null(gender, (ts, kafka_partition, seq)) AS first_gender
  FROM m GROUP BY movie_id
),
by_gender AS (SELECT movie_id, gender, count(*) AS n FROM m GROUP BY movie_id, gender),
cand AS (
  SELECT f.user_id, g.movie_id, CAST(len(list_intersect(g.genres, f.fav)) AS INTEGER) AS match_count,
         len(list_filter(f.fav, lambda x: NOT list_contains(g.genres, x))) = 0 AS exact
  FROM fav f CROSS JOIN mg g
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = f.user_id AND m.movie_id = g.movie_id)
),
hybrid AS (
  SELECT c.user_id, c.movie_id, c.match_count, c.exact,
         CASE WHEN c.exact THEN CAST({_PTS.format(x='abs(d.age - a.first_age)')}
                                + CASE WHEN a.first_gender = d.gender THEN 3 ELSE 0 END AS DOUBLE)
              ELSE {_PTS.format(x='abs(d.age - a.mean_age)')} + 3.0 * coalesce(b.n, 0) / a.n_rows END
           AS demo_score
  FROM cand c LEFT JOIN demo d USING (user_id) JOIN aud a USING (movie_id)
  LEFT JOIN by_gender b ON b.movie_id = c.movie_id AND b.gender = d.gender
  WHERE c.match_count > 0
)"""

HYBRID_SCORES_SQL = "WITH " + HYBRID_CTE + "\nSELECT * FROM hybrid"

RECOMMEND_HYBRID_SQL = "WITH " + HYBRID_CTE + """
SELECT user_id, rank, movie_id, match_count, exact, demo_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY exact DESC, match_count DESC,
                 round(demo_score, 9) DESC, movie_id) AS INTEGER) AS rank FROM hybrid)
WHERE rank <= 10"""

EXCLUDE_SEEN_SQL = "WITH " + INTERACTIONS_CTE + """
SELECT kafka_partition, seq, user_id, CAST(position AS INTEGER) AS position, movie_id FROM (
  SELECT kafka_partition, seq, user_id, movie_id,
         row_number() OVER (PARTITION BY kafka_partition, seq ORDER BY pos) AS position
  FROM (SELECT kafka_partition, seq, user_id, unnest(items) AS movie_id,
               generate_subscripts(items, 1) AS pos
        FROM requests WHERE status = 200 AND user_id IS NOT NULL) x
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.user_id = x.user_id
                    AND l.movie_id = x.movie_id AND l.rating > 0))
WHERE position <= 20"""
