"""Shared DuckDB SQL fragments used to define the queries' expected results."""

from kilnbook.queries.rehearsal import NOW

NOW_SQL = f"TIMESTAMP '{NOW}'"
NORMAL_SQL = "isfinite(temperature) AND temperature < 100"
ANOMALY_SQL = "isfinite(temperature) AND temperature >= 100"
MEASURED_SQL = "sensor_id IS NOT NULL AND isfinite(temperature)"
TIMESTAMPED_SQL = f"{MEASURED_SQL} AND reading_time IS NOT NULL"
VALID_ID_LENGTH_SQL = "coalesce(length(sensor_id), 0) <= 50"
FAHRENHEIT_SQL = "temperature * 9 / 5 + 32"
STORED_TEMPERATURES_SQL = (
    f"temperature::FLOAT AS temperature_c, ({FAHRENHEIT_SQL})::FLOAT AS temperature_f"
)

DRAW_SQL = (
    "(300 + ('0x' || substr(md5('42:score:' || user_id), 1, 8))::BIGINT % 301)::INT"
)
SCORE_SQL = f"least(990, {DRAW_SQL} + 10 * floor(income / 1000))::INT"
SCORABLE_SQL = "income IS NOT NULL AND loan_amt IS NOT NULL"


def grade_sql(score_expr: str) -> str:
    """Return a SQL expression that maps a credit score to its grade."""
    return f"CASE WHEN {score_expr} >= 800 THEN 'A' WHEN {score_expr} >= 600 THEN 'B' WHEN {score_expr} < 600 THEN 'C' END"


SCORE_AND_GRADE_SQL = f"{SCORE_SQL} AS credit_score, {grade_sql(SCORE_SQL)} AS grade"


def _amount_sql(column: str) -> str:
    is_integer = f"regexp_full_match({column}, ' *[+-]?[0-9]+([.]0+)? *')"
    parsed_int = f"try_cast(split_part({column}, '.', 1) AS INT)"
    return f"""
        CASE WHEN {is_integer} THEN {parsed_int} END AS {column}_number,
        CASE WHEN {column} IS NULL THEN '{column}:missing' WHEN NOT {is_integer} THEN '{column}:not_integer'
             WHEN {parsed_int} IS NULL THEN '{column}:out_of_range' END AS {column}_fault"""


VALIDATED_REQUESTS_SQL = f"""
SELECT *, count(errors) OVER (PARTITION BY batch_id) = 0 AS batch_ok
FROM (
    SELECT request_id, batch_id, sent_at, user_id, income_number AS income, loan_amt_number AS loan_amt,
           nullif(concat_ws(',', user_fault, income_fault, loan_amt_fault), '') AS errors
    FROM (
        SELECT request_id, batch_id, sent_at, user_id, {_amount_sql("income")}, {_amount_sql("loan_amt")},
               CASE WHEN user_id IS NULL THEN 'user_id:missing'
                    WHEN length(user_id) > 50 THEN 'user_id:too_long' END AS user_fault
        FROM score_requests
    )
)
"""

LATEST_FEED_RECORDS_SQL = """
SELECT user_id, income, loan_amt FROM customer_feed WHERE length(user_id) <= 50
QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
"""


def is_file_time_sql(text_expr: str) -> str:
    """Return a SQL predicate that checks whether a non-null string is a valid timestamp in the files' format."""
    pattern = "'%Y-%m-%d %H:%M:%S'"
    return f"coalesce(strftime(try_strptime({text_expr}, {pattern}), {pattern}) = {text_expr}, false)"


# Defines the CTEs json_elements (one row per array element in a landed file)
# and json_writes (the validation result for each file version).
PARSED_JSON_SQL = f"""
json_arrays AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*\\[') THEN body END AS elements
    FROM sensor_files
),
json_elements AS (
    SELECT file_id, json_type(element) = 'OBJECT' AS is_object,
           element ->> 'sensor_id' AS sensor_id, element ->> 'status' AS status,
           try_cast(element ->> 'timestamp' AS TIMESTAMP) AS reading_time,
           try_cast(element ->> 'temperature' AS DOUBLE) AS temperature,
           coalesce(json_type(element, '$.sensor_id'), 'NULL') IN ('NULL', 'VARCHAR')
           AND coalesce(json_type(element, '$.status'), 'NULL') IN ('NULL', 'VARCHAR')
           AND coalesce(json_type(element, '$.temperature'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
           AND ((element ->> 'timestamp') IS NULL OR {is_file_time_sql("(element ->> 'timestamp')")}) AS is_valid
    FROM (SELECT file_id, unnest(json_extract(elements, '$[*]')) AS element FROM json_arrays)
),
json_writes AS (
    SELECT *, coalesce(file_id = max(file_id) FILTER (verdict = 'good') OVER (PARTITION BY file_path), false)
              AS is_current
    FROM (
        SELECT file_id, file_path, ds,
               CASE WHEN body IS NULL OR regexp_full_match(body, '[ \\t\\r\\n]*') THEN 'empty'
                    WHEN elements IS NULL OR file_id IN (SELECT file_id FROM json_elements WHERE is_object IS NOT TRUE)
                    THEN 'malformed'
                    WHEN file_id IN (SELECT file_id FROM json_elements WHERE NOT is_valid) THEN 'bad_value'
                    ELSE 'good' END AS verdict
        FROM json_arrays
    )
)
"""
