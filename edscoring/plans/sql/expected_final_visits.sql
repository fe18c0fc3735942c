-- expected_final_visits: reference result in DuckDB SQL over the input tables registered as views.
WITH today AS (SELECT max(CAST(discharge_at AS DATE)) AS t FROM ed_visits), firsts AS (
  SELECT facility_id, CAST(discharge_at AS DATE) AS day,
    greatest(CAST(received_at AS DATE) - CAST(discharge_at AS DATE), 0) AS delay
  FROM ed_visits, today WHERE CAST(received_at AS DATE) <= t
  QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at) = 1
), recent AS (
  SELECT facility_id, day, count(*) AS arrived FROM firsts, today WHERE day > t - 120 AND day <= t GROUP BY ALL
), judged AS (
  SELECT r.facility_id, r.day, r.arrived,
    (SELECT count(*) FILTER (f.delay <= t - r.day) / nullif(count(*), 0) FROM firsts f
     WHERE f.facility_id = r.facility_id AND f.day <= t - 120 AND f.delay <= 120) AS completeness
  FROM recent r, today
)
SELECT *, arrived / nullif(completeness, 0) AS expected FROM judged
