-- visit_version_mismatches: reference result in DuckDB SQL over the input tables registered as views.
SELECT visit_id, discharge_at, dx, dx_version, expected_version FROM (
  SELECT *, CASE WHEN epoch(discharge_at) < epoch(TIMESTAMPTZ '2015-10-01 00:00:00+00') THEN 9 ELSE 10 END AS expected_version FROM ed_visits
) WHERE dx_version IS NULL OR dx_version <> expected_version
