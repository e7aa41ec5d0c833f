"""DuckDB SQL shared by the check statements of the queries.

The statements restate, in plain SQL over the stored input tables, what the
Spark queries compute; the tests run both and compare. Each fragment is a
list of common table expressions.
"""

# Parsed snapshot lines: INT id, stamp text, UTC timestamp, local clock and
# value, with the same rules as the Spark functions.
READINGS = r"""
lines AS (
  SELECT *,
         regexp_extract(file_path, '[^/]*$', 0) AS file_name_,
         trim(id) AS id_trim_,
         trim(linear_color_weighting) AS v_trim_
  FROM snapshot_rows
),
stamped AS (
  SELECT *,
         CASE WHEN regexp_extract(file_name_, '([0-9]{14})', 1) <> ''
              THEN regexp_extract(file_name_, '([0-9]{14})', 1)
              ELSE regexp_extract(file_path, '([0-9]{14})', 1) END AS stamp_,
         CASE WHEN regexp_full_match(id_trim_, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND trunc(TRY_CAST(id_trim_ AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
              THEN CAST(trunc(TRY_CAST(id_trim_ AS DOUBLE)) AS INTEGER) END AS id_int_,
         CASE WHEN regexp_full_match(v_trim_, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(v_trim_ AS DOUBLE))
              THEN TRY_CAST(v_trim_ AS DOUBLE) END AS v_
  FROM lines
),
readings AS (
  SELECT *,
         CASE WHEN regexp_full_match(stamp_, '[0-9]{14}') AND CAST(substr(stamp_, 13, 2) AS INTEGER) < 60
              THEN TRY_STRPTIME(stamp_, '%Y%m%d%H%M%S') END AS ts_
  FROM stamped
),
local_readings AS (
  SELECT *,
         CAST(timezone('America/Mexico_City', timezone('UTC', ts_)) AS TIMESTAMP) AS local_ts_,
         CAST(hour(timezone('America/Mexico_City', timezone('UTC', ts_))) AS INTEGER) AS hour_mx_
  FROM readings
)"""

# Consolidated catalog: per id and coordinate, the first non-NULL value from
# the 2024 catalog, else the 2025 one; the smaller within a catalog.
LOCATIONS = r"""
cat_rows AS (
  SELECT 2024 AS source,
         CASE WHEN id BETWEEN -2147483648 AND 2147483647 THEN CAST(id AS INTEGER) END AS id,
         CASE WHEN regexp_full_match(trim(Coordx), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(Coordx) AS DOUBLE)) THEN TRY_CAST(trim(Coordx) AS DOUBLE) END AS Coordx,
         CASE WHEN regexp_full_match(trim(Coordy), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(Coordy) AS DOUBLE)) THEN TRY_CAST(trim(Coordy) AS DOUBLE) END AS Coordy
  FROM locpoints_2024
  UNION ALL
  SELECT 2025 AS source,
         CASE WHEN location_id BETWEEN -2147483648 AND 2147483647 THEN CAST(location_id AS INTEGER) END,
         CASE WHEN isfinite(Longitud) THEN Longitud END,
         CASE WHEN isfinite(Latitud) THEN Latitud END
  FROM locpoints_2025
),
locations AS (
  SELECT id,
         arg_min(Coordx, (source, Coordx)) FILTER (WHERE Coordx IS NOT NULL) AS Coordx,
         arg_min(Coordy, (source, Coordy)) FILTER (WHERE Coordy IS NOT NULL) AS Coordy
  FROM cat_rows WHERE id IS NOT NULL GROUP BY id
)"""

TARGET_HOURS_SQL = "(7, 9, 11, 13, 15, 17, 19, 21, 23)"


def with_ctes(*fragments: str) -> str:
    return "WITH " + ",\n".join(f.strip() for f in fragments)
