"""Shared job helpers: the default output folder and SQL definitions of the cleaned tables."""

from pyspark.sql import SparkSession

from tastegrid.functions.lines import HEADER
from tastegrid.sources.storage import new_folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new folder in shared storage."""
    return output or new_folder(spark, "output")


# Dot product of the user factor vector u and the item factor vector v.
DOT_SQL = "(" + " + ".join(f"u[{j}] * v[{j}]" for j in range(1, 11)) + ")"

# CTEs for valid ratings, events and factor vectors, and for ratings scored by the stored model.
CLEANED_TABLES_SQL = f"""
WITH kept AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
), events AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
), users AS (
    SELECT user_id, features AS u FROM user_factors
    WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
), items AS (
    SELECT item_id, features AS v FROM item_factors
    WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
), newest_updates AS (
    SELECT * FROM user_factor_updates
    WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY run_no DESC) = 1
), scored AS (
    SELECT kept.*, {DOT_SQL} AS prediction, rating - prediction AS error
    FROM kept LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
), labelled AS (
    SELECT *, (ts % 10)::INT AS bucket,
        CASE WHEN bucket < 6 THEN 'train' WHEN bucket < 8 THEN 'validation' ELSE 'test' END AS split
    FROM kept
)"""

# CTEs for every archived line with its rejection reason, if any, and for the parsed ratings.
PARSED_LINES_SQL = rf"""
WITH fields AS (
    SELECT *, raw_line = '{HEADER}' AS is_header,
        list_transform(string_split(raw_line, ',')[1:4], lambda x: trim(x, ' ')) AS texts,
        list_transform(texts, lambda x:
            if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL)) AS numbers,
        CASE WHEN regexp_full_match(texts[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(texts[3] AS DOUBLE) END AS rating
    FROM rating_lines
), judged AS (
    SELECT *, CASE
        WHEN is_header THEN NULL
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN len(texts) < 4 THEN 'too_few_fields'
        WHEN numbers[1] IS NULL THEN 'bad_user'
        WHEN numbers[2] IS NULL THEN 'bad_item'
        WHEN rating IS NULL OR NOT isfinite(rating) THEN 'bad_rating'
        WHEN numbers[4] IS NULL THEN 'bad_ts' END AS reason
    FROM fields
), parsed AS (
    SELECT file_name, line_no,
        numbers[1] AS user_id, numbers[2] AS item_id, rating, numbers[4] AS ts
    FROM judged WHERE reason IS NULL AND NOT is_header
)"""
