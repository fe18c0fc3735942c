-- revision_impact_on_visits: reference result in DuckDB SQL over the input tables registered as views.
WITH s1_lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM score_files WHERE file_name = '2015_icd10_update.csv'
), s1_fields AS (
  SELECT file_name, line_no, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
  FROM s1_lines WHERE line_no > 1 AND text <> ''
), s1 AS (
  SELECT file_name, line_no,
    CASE WHEN f[1] = '' THEN NULL WHEN starts_with(f[1], '"') THEN replace(substring(f[1], 2, length(f[1]) - 2), '""', '"') ELSE f[1] END AS dx,
    CASE WHEN f[2] = '' THEN NULL WHEN starts_with(f[2], '"') THEN replace(substring(f[2], 2, length(f[2]) - 2), '""', '"') ELSE f[2] END AS dxname,
    CASE WHEN f[3] = '' THEN NULL WHEN starts_with(f[3], '"') THEN replace(substring(f[3], 2, length(f[3]) - 2), '""', '"') ELSE f[3] END AS dxshort,
    CAST(CASE WHEN f[4] = '' THEN NULL WHEN starts_with(f[4], '"') THEN replace(substring(f[4], 2, length(f[4]) - 2), '""', '"') ELSE f[4] END AS DECIMAL(22,20)) AS edcnnpa,
    CAST(CASE WHEN f[5] = '' THEN NULL WHEN starts_with(f[5], '"') THEN replace(substring(f[5], 2, length(f[5]) - 2), '""', '"') ELSE f[5] END AS DECIMAL(22,20)) AS edcnpa,
    CAST(CASE WHEN f[6] = '' THEN NULL WHEN starts_with(f[6], '"') THEN replace(substring(f[6], 2, length(f[6]) - 2), '""', '"') ELSE f[6] END AS DECIMAL(22,20)) AS epct,
    CAST(CASE WHEN f[7] = '' THEN NULL WHEN starts_with(f[7], '"') THEN replace(substring(f[7], 2, length(f[7]) - 2), '""', '"') ELSE f[7] END AS DECIMAL(22,20)) AS noner,
    CAST(CASE WHEN f[8] = '' THEN NULL WHEN starts_with(f[8], '"') THEN replace(substring(f[8], 2, length(f[8]) - 2), '""', '"') ELSE f[8] END AS DECIMAL(22,20)) AS alcohol,
    CAST(CASE WHEN f[9] = '' THEN NULL WHEN starts_with(f[9], '"') THEN replace(substring(f[9], 2, length(f[9]) - 2), '""', '"') ELSE f[9] END AS DECIMAL(22,20)) AS drug,
    CAST(CASE WHEN f[10] = '' THEN NULL WHEN starts_with(f[10], '"') THEN replace(substring(f[10], 2, length(f[10]) - 2), '""', '"') ELSE f[10] END AS DECIMAL(22,20)) AS injury,
    CAST(CASE WHEN f[11] = '' THEN NULL WHEN starts_with(f[11], '"') THEN replace(substring(f[11], 2, length(f[11]) - 2), '""', '"') ELSE f[11] END AS DECIMAL(22,20)) AS psych,
    CAST(CASE WHEN f[12] = '' THEN NULL WHEN starts_with(f[12], '"') THEN replace(substring(f[12], 2, length(f[12]) - 2), '""', '"') ELSE f[12] END AS DECIMAL(22,20)) AS unc
  FROM s1_fields
),
s2_lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM score_files WHERE file_name = '2017_icd10_patch.csv'
), s2_fields AS (
  SELECT file_name, line_no, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
  FROM s2_lines WHERE line_no > 1 AND text <> ''
), s2 AS (
  SELECT file_name, line_no,
    CASE WHEN f[1] = '' THEN NULL WHEN starts_with(f[1], '"') THEN replace(substring(f[1], 2, length(f[1]) - 2), '""', '"') ELSE f[1] END AS dx,
    CASE WHEN f[2] = '' THEN NULL WHEN starts_with(f[2], '"') THEN replace(substring(f[2], 2, length(f[2]) - 2), '""', '"') ELSE f[2] END AS dxname,
    CASE WHEN f[3] = '' THEN NULL WHEN starts_with(f[3], '"') THEN replace(substring(f[3], 2, length(f[3]) - 2), '""', '"') ELSE f[3] END AS dxshort,
    CAST(CASE WHEN f[4] = '' THEN NULL WHEN starts_with(f[4], '"') THEN replace(substring(f[4], 2, length(f[4]) - 2), '""', '"') ELSE f[4] END AS DECIMAL(22,20)) AS edcnnpa,
    CAST(CASE WHEN f[5] = '' THEN NULL WHEN starts_with(f[5], '"') THEN replace(substring(f[5], 2, length(f[5]) - 2), '""', '"') ELSE f[5] END AS DECIMAL(22,20)) AS edcnpa,
    CAST(CASE WHEN f[6] = '' THEN NULL WHEN starts_with(f[6], '"') THEN replace(substring(f[6], 2, length(f[6]) - 2), '""', '"') ELSE f[6] END AS DECIMAL(22,20)) AS epct,
    CAST(CASE WHEN f[7] = '' THEN NULL WHEN starts_with(f[7], '"') THEN replace(substring(f[7], 2, length(f[7]) - 2), '""', '"') ELSE f[7] END AS DECIMAL(22,20)) AS noner,
    CAST(CASE WHEN f[8] = '' THEN NULL WHEN starts_with(f[8], '"') THEN replace(substring(f[8], 2, length(f[8]) - 2), '""', '"') ELSE f[8] END AS DECIMAL(22,20)) AS alcohol,
    CAST(CASE WHEN f[9] = '' THEN NULL WHEN starts_with(f[9], '"') THEN replace(substring(f[9], 2, length(f[9]) - 2), '""', '"') ELSE f[9] END AS DECIMAL(22,20)) AS drug,
    CAST(CASE WHEN f[10] = '' THEN NULL WHEN starts_with(f[10], '"') THEN replace(substring(f[10], 2, length(f[10]) - 2), '""', '"') ELSE f[10] END AS DECIMAL(22,20)) AS injury,
    CAST(CASE WHEN f[11] = '' THEN NULL WHEN starts_with(f[11], '"') THEN replace(substring(f[11], 2, length(f[11]) - 2), '""', '"') ELSE f[11] END AS DECIMAL(22,20)) AS psych,
    CAST(CASE WHEN f[12] = '' THEN NULL WHEN starts_with(f[12], '"') THEN replace(substring(f[12], 2, length(f[12]) - 2), '""', '"') ELSE f[12] END AS DECIMAL(22,20)) AS unc
  FROM s2_fields
),
latest AS (
  SELECT visit_id, facility_id, patient_id, discharge_at, received_at, dx, dx_version, other_dx, age, sex, payer, disposition FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) AS rn FROM ed_visits
  ) WHERE rn = 1
),
sc AS (
  SELECT v.facility_id,
  COALESCE(a.edcnnpa, 0) AS f1_edcnnpa, COALESCE(b.edcnnpa, 0) AS f2_edcnnpa, COALESCE(a.edcnpa, 0) AS f1_edcnpa, COALESCE(b.edcnpa, 0) AS f2_edcnpa, COALESCE(a.epct, 0) AS f1_epct, COALESCE(b.epct, 0) AS f2_epct, COALESCE(a.noner, 0) AS f1_noner, COALESCE(b.noner, 0) AS f2_noner, COALESCE(a.alcohol, 0) AS f1_alcohol, COALESCE(b.alcohol, 0) AS f2_alcohol, COALESCE(a.drug, 0) AS f1_drug, COALESCE(b.drug, 0) AS f2_drug, COALESCE(a.injury, 0) AS f1_injury, COALESCE(b.injury, 0) AS f2_injury, COALESCE(a.psych, 0) AS f1_psych, COALESCE(b.psych, 0) AS f2_psych, COALESCE(a.unc, 1) AS f1_unc, COALESCE(b.unc, 1) AS f2_unc
  FROM latest v LEFT JOIN s1 a ON v.dx = a.dx LEFT JOIN s2 b ON v.dx = b.dx
)
SELECT facility_id, CAST(count(*) AS BIGINT) AS visits,
  CAST(CAST(SUM(f2_edcnnpa) AS DECIMAL(32,20)) - CAST(SUM(f1_edcnnpa) AS DECIMAL(32,20)) AS DECIMAL(33,20)) AS delta_edcnnpa, CAST(CAST(SUM(f2_edcnpa) AS DECIMAL(32,20)) - CAST(SUM(f1_edcnpa) AS DECIMAL(32,20)) AS DECIMAL(33,20)) AS delta_edcnpa, CAST(CAST(SUM(f2_epct) AS DECIMAL(32,20)) - CAST(SUM(f1_epct) AS DECIMAL(32,20)) AS DECIMAL(33,20)) AS delta_epct, CAST(CAST(SUM(f2_noner) AS DECIMAL(32,20)) - CAST(SUM(f1_noner) AS DECIMAL(32,20)) AS DECIMAL(33,20)) AS delta_noner, CAST(CAST(SUM(f2_alcohol) AS DECIMAL(32,20)) - CAST(SUM(f1_alcohol) AS DECIMAL(32,20)) AS DECIMAL(33,20)) AS delta_alcohol, CAST(CAST(SUM(f2_drug) AS DECIMAL(32,20)) - CAST(SUM(f1_drug) AS DECIMAL(32,20)) AS DECIMAL(33,20)) AS delta_drug, CAST(CAST(SUM(f2_injury) AS DECIMAL(32,20)) - CAST(SUM(f1_injury) AS DECIMAL(32,20)) AS DECIMAL(33,20)) AS delta_injury, CAST(CAST(SUM(f2_psych) AS DECIMAL(32,20)) - CAST(SUM(f1_psych) AS DECIMAL(32,20)) AS DECIMAL(33,20)) AS delta_psych, CAST(CAST(SUM(f2_unc) AS DECIMAL(32,20)) - CAST(SUM(f1_unc) AS DECIMAL(32,20)) AS DECIMAL(33,20)) AS delta_unc
FROM sc GROUP BY 1
