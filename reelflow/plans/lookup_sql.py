"""Independent SQL (DuckDB dialect) for the lookup-reply jobs."""

from reelflow.functions.text import WHITESPACE as _WS

_CLASSIFY = """CASE WHEN status_code IS NULL THEN 'no_reply'
              WHEN status_code <> 200 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
              WHEN NOT list_has_all(json_keys(body), {keys}) THEN 'missing_keys' END"""

# Every reply of both services with its validity reason.
REPLIES_CTE = f"""
replies AS (
  SELECT 'movie' AS source, movie_id AS key, fetched_at, status_code,
         {_CLASSIFY.format(keys="['id', 'title', 'genres']")} AS reason
  FROM movie_fetches
  UNION ALL
  SELECT 'user' AS source, CAST(user_id AS VARCHAR) AS key, fetched_at, status_code,
         {_CLASSIFY.format(keys="['user_id']")} AS reason
  FROM user_fetches
),
movie_ok AS (
  SELECT * FROM movie_fetches
  WHERE ({_CLASSIFY.format(keys="['id', 'title', 'genres']")}) IS NULL
),
user_ok AS (
  SELECT * FROM user_fetches
  WHERE ({_CLASSIFY.format(keys="['user_id']")}) IS NULL
)"""


def text_of(key: str) -> str:
    """Python-style text of a top-level key."""
    return (f"CASE WHEN json_type(body, '$.{key}') = 'BOOLEAN' THEN "
            f"CASE WHEN json_extract_string(body, '$.{key}') = 'true' THEN 'True' "
            f"ELSE 'False' END ELSE json_extract_string(body, '$.{key}') END")


def names_of(key: str) -> str:
    return (f"list_filter(json_extract_string(body, '$.{key}[*].name'), "
            f"lambda x: x IS NOT NULL)")


def integer_of(key: str, target: str = "BIGINT") -> str:
    return (f"CASE WHEN json_type(body, '$.{key}') IN ('BIGINT', 'UBIGINT') "
            f"AND regexp_full_match(json_extract_string(body, '$.{key}'), '-?\\d+') "
            f"THEN try_cast(json_extract_string(body, '$.{key}') AS {target}) END")


_CATALOG_KEYS = ("id", "tmdb_id", "imdb_id", "title", "original_title", "adult",
                 "belongs_to_collection", "budget", "genres", "homepage",
                 "original_language", "overview", "popularity", "poster_path",
                 "production_companies", "production_countries", "release_date",
                 "revenue", "runtime", "spoken_languages", "status",
                 "vote_average", "vote_count")
_LISTS = ("genres", "production_companies", "production_countries",
          "spoken_languages")


def _flat_col(k: str) -> str:
    if k in _LISTS:
        return (f"CASE WHEN json_type(body, '$.{k}') = 'ARRAY' THEN "
                f"nullif(array_to_string({names_of(k)}, '|'), '') END AS {k}")
    if k == "belongs_to_collection":
        return (f"CASE WHEN json_type(body, '$.{k}') = 'OBJECT' THEN "
                f"json_extract_string(body, '$.{k}.name') END AS {k}")
    return f"{text_of(k)} AS {k}"


FLATTEN_CATALOG_SQL = "WITH " + REPLIES_CTE + "\nSELECT movie_id, fetched_at, " + \
    ", ".join(_flat_col(k) for k in _CATALOG_KEYS) + " FROM movie_ok"

FLATTEN_USERS_SQL = "WITH " + REPLIES_CTE + f"""
SELECT user_id, fetched_at, {text_of('user_id')} AS body_user_id, {text_of('age')} AS age,
       {text_of('occupation')} AS occupation, {text_of('gender')} AS gender
FROM user_ok"""

VALIDATE_API_RECORDS_SQL = "WITH " + REPLIES_CTE + """
SELECT source, key, fetched_at, status_code, reason IS NULL AS is_valid, reason FROM replies"""

ENRICHMENT_COUNTS_SQL = "WITH " + REPLIES_CTE + """
SELECT s.source, coalesce(count(r.source), 0) AS fetches,
       count(*) FILTER (WHERE r.reason IS NULL AND r.source IS NOT NULL) AS successes,
       count(*) FILTER (WHERE r.reason IS NOT NULL) AS errors,
       count(DISTINCT r.key) AS distinct_keys,
       count(DISTINCT r.key) FILTER (WHERE r.reason IS NULL) AS keys_ok
FROM (VALUES ('movie'), ('user')) s(source) LEFT JOIN replies r ON r.source = s.source
GROUP BY s.source"""

# The clean movie dimension: latest usable reply per body id, typed.
CATALOG_CTE = REPLIES_CTE + f""",
catalog AS (
  SELECT movie_id, title, imdb_id, tmdb_id, adult, release_date, revenue, runtime,
         vote_average, vote_count, genres
  FROM (
    SELECT json_extract_string(body, '$.id') AS movie_id,
           {text_of('title')} AS title, {text_of('imdb_id')} AS imdb_id,
           {integer_of('tmdb_id')} AS tmdb_id,
           CASE WHEN json_type(body, '$.adult') = 'BOOLEAN'
                THEN CAST(json_extract_string(body, '$.adult') = 'true' AS INTEGER) END AS adult,
           CASE WHEN json_type(body, '$.release_date') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(body, '$.release_date'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                THEN CAST(try_strptime(json_extract_string(body, '$.release_date'), '%Y-%m-%d') AS DATE) END
             AS release_date,
           {integer_of('revenue')} AS revenue, {integer_of('runtime', 'INTEGER')} AS runtime,
           CASE WHEN json_type(body, '$.vote_average') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(json_extract_string(body, '$.vote_average') AS DOUBLE) END AS vote_average,
           {integer_of('vote_count')} AS vote_count,
           CASE WHEN json_type(body, '$.genres') = 'ARRAY' THEN {names_of('genres')}
                ELSE CAST([] AS VARCHAR[]) END AS genres,
           row_number() OVER (PARTITION BY json_extract_string(body, '$.id')
                              ORDER BY fetched_at DESC, body DESC) AS rn
    FROM movie_ok WHERE json_extract_string(body, '$.id') IS NOT NULL)
  WHERE rn = 1
),
users AS (
  SELECT user_id,
         CASE WHEN json_type(body, '$.age') IN ('BIGINT', 'UBIGINT')
               AND regexp_full_match(json_extract_string(body, '$.age'), '-?\\d+')
                THEN try_cast(json_extract_string(body, '$.age') AS INTEGER)
              WHEN json_type(body, '$.age') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(body, '$.age'), '\\d+')
                THEN try_cast(json_extract_string(body, '$.age') AS INTEGER) END AS age,
         nullif({text_of('occupation')}, '') AS occupation,
         nullif({text_of('gender')}, '') AS gender
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, body DESC) AS rn
        FROM user_ok)
  WHERE rn = 1
)"""

BUILD_MOVIE_CATALOG_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM catalog"
BUILD_USER_TABLE_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM users"

AGE_BRACKET_SQL = "WITH " + CATALOG_CTE + """
SELECT user_id, age,
       CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 18 THEN 'under_18'
            WHEN age < 25 THEN '18_to_25' WHEN age < 35 THEN '25_to_35'
            WHEN age < 50 THEN '35_to_50' ELSE 'over_50' END AS age_bracket
FROM users"""

EXPORT_USER_IDS_SQL = "WITH " + REPLIES_CTE + f"""
SELECT fetched_at, user_id_text FROM (
  SELECT fetched_at, trim({text_of('user_id')}, '{_WS}') AS user_id_text FROM user_ok)
WHERE user_id_text IS NOT NULL AND user_id_text <> ''"""
