-- dedupe_visits: reference result in DuckDB SQL over the input tables registered as views.
WITH latest AS (
  SELECT visit_id, facility_id, patient_id, discharge_at, received_at, dx, dx_version, other_dx, age, sex, payer, disposition FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) AS rn FROM ed_visits
  ) WHERE rn = 1
)
SELECT * FROM latest
