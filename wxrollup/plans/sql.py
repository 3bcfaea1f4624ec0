"""SQL fragments shared by the DuckDB statements that restate the reports.

They spell out, in set-based SQL, the acceptance rule, the choice of one
document per location-day and the exact rounding, so each report's statement
reads as a few lines on top of them.
"""


def rounded(total: str, n: str, places: int = 2) -> str:
    """SQL for ``total / n`` (total in millionths) rounded half away from zero."""
    step = 10 ** (6 - places)
    return (f"(CASE WHEN ({n}) > 0 THEN (sign({total}) * ((2 * abs({total}) + {step} * ({n})) "
            f"// ({2 * step} * ({n}))))::DOUBLE / {10 ** places} END)")


def micros(x: str) -> str:
    """SQL for a double in integer millionths."""
    return f"CAST(round(({x}) * 1000000) AS BIGINT)"


def round2(x: str) -> str:
    """SQL rounding one double to 2 places on its decimal value."""
    return rounded(micros(x), "1")


def report_sql(source: str) -> str:
    """SQL formatting typed daily rows of ``source`` as the seven report strings."""
    def unit(c: str, u: str) -> str:
        return f"CAST({c} AS VARCHAR) || '{u}' AS {c}"
    return f"""
SELECT strftime(obs_date, '%d-%m-%Y') AS "Date", city AS "City",
       {unit('Max_temperature', '°C')}, {unit('Min_temperature', '°C')},
       {unit('Avg_temperature', '°C')}, {unit('Total_precipitation', 'mm')},
       {unit('Avg_precipitation', 'mm')}
FROM {source}"""


def _bad_elements(path: str) -> str:
    return (f"(json_type(j, '{path}') = 'ARRAY' AND coalesce(list_bool_or(list_transform("
            f"json_extract(j, '{path}[*]'), lambda e: json_type(e) NOT IN "
            f"('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), false))")


#: Decoding and acceptance reason of the rows of a ``replies`` CTE
#: (columns status and body, among others).
CLASSIFY_CTE = f"""
decoded AS (
  SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j
  FROM replies
),
classified AS (
  SELECT *,
    CASE
      WHEN status IS NULL OR status <> 200 THEN 'bad_status'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed_json'
      WHEN {_bad_elements('$.hourly.temperature_2m')} OR {_bad_elements('$.hourly.precipitation')}
        THEN 'malformed_json'
      WHEN json_type(j, '$.hourly') IS DISTINCT FROM 'OBJECT'
        OR json_type(j, '$.hourly.temperature_2m') IS DISTINCT FROM 'ARRAY'
        OR json_type(j, '$.hourly.precipitation') IS DISTINCT FROM 'ARRAY' THEN 'missing_series'
    END AS reason
  FROM decoded
)"""

#: Distinct replies with their acceptance reason (null when accepted).
CLASSIFIED_REPLIES_CTE = """
replies AS (
  SELECT DISTINCT ON (response_id) response_id, location_id, obs_date, status, body, error, fetched_at
  FROM api_responses
),""" + CLASSIFY_CTE

#: Latest landed document per path, as replies (status 200, content as body).
LANDED_PATTERN_SQL = "(^|/)landing/location_id=([0-9]+)/weather_date-([0-9]{4}-[0-9]{2}-[0-9]{2})[.]json$"
LANDED_REPLIES_CTE = f"""
replies AS (
  SELECT path, TRY_CAST(regexp_extract(path, '{LANDED_PATTERN_SQL}', 2) AS BIGINT) AS location_id,
         try_strptime(regexp_extract(path, '{LANDED_PATTERN_SQL}', 3), '%Y-%m-%d')::DATE AS obs_date,
         200 AS status, content AS body
  FROM landed_files WHERE regexp_matches(path, '{LANDED_PATTERN_SQL}')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) = 1
),""" + CLASSIFY_CTE

#: The chosen document per location-day, with its series as DOUBLE[].
CHOSEN_DOCUMENTS_CTE = CLASSIFIED_REPLIES_CTE + """,
docs AS (
  SELECT location_id, obs_date, response_id, fetched_at,
         CAST(json_extract(j, '$.hourly.temperature_2m') AS DOUBLE[]) AS t,
         CAST(json_extract(j, '$.hourly.precipitation') AS DOUBLE[]) AS p,
         json_extract(j, '$.hourly.time') AS time_j
  FROM classified WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, obs_date
                             ORDER BY fetched_at DESC, response_id DESC) = 1
),
readings AS (
  SELECT location_id, obs_date, response_id, time_j, pos,
         t[pos + 1] AS temperature_2m, p[pos + 1] AS precipitation
  FROM docs, unnest(CASE WHEN greatest(len(t), len(p)) = 0 THEN [NULL::BIGINT]
                         ELSE range(greatest(len(t), len(p))) END) AS u(pos)
)"""

#: The typed daily summary per location-day (without city).
DAILY_CTE = CHOSEN_DOCUMENTS_CTE + f""",
daily_raw AS (
  SELECT location_id, obs_date,
         max(temperature_2m) AS hi, min(temperature_2m) AS lo,
         sum({micros('temperature_2m')}) AS ts, count(temperature_2m) AS tn,
         sum({micros('precipitation')}) AS ps, count(precipitation) AS pn
  FROM readings GROUP BY location_id, obs_date
),
daily AS (
  SELECT location_id, obs_date,
         {round2('hi')} AS Max_temperature,
         {round2('lo')} AS Min_temperature,
         {rounded('ts', 'tn')} AS Avg_temperature,
         {rounded('ps', 'CASE WHEN pn > 0 THEN 1 END')} AS Total_precipitation,
         {rounded('ps', 'pn')} AS Avg_precipitation
  FROM daily_raw
)"""
