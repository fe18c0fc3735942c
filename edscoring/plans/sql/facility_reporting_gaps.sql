-- facility_reporting_gaps: reference result in DuckDB SQL over the input tables registered as views.
WITH lv AS (
  SELECT * FROM ed_visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) = 1
), days AS (
  SELECT DISTINCT facility_id, CAST(discharge_at AS DATE) AS day FROM lv
), calendar AS (
  SELECT facility_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM days), INTERVAL 1 DAY)) AS DATE) AS day
  FROM days GROUP BY facility_id
), silent AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY facility_id ORDER BY day) AS INTEGER) AS stretch
  FROM calendar ANTI JOIN days USING (facility_id, day)
)
SELECT facility_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM silent GROUP BY facility_id, stretch HAVING count(*) >= 7
