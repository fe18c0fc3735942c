-- ingest_visits: reference result in DuckDB SQL over the input tables registered as views.
SELECT visit_id, facility_id, patient_id, discharge_at, received_at, dx, dx_version, other_dx, age, sex, payer, disposition FROM ed_visits
