-- age_band_class_totals: reference result in DuckDB SQL over the input tables registered as views.
WITH s0_lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM score_files WHERE file_name = '2015_icd10_update.csv'
), s0_fields AS (
  SELECT file_name, line_no, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
  FROM s0_lines WHERE line_no > 1 AND text <> ''
), s0 AS (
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
  FROM s0_fields
),
latest AS (
  SELECT visit_id, facility_id, patient_id, discharge_at, received_at, dx, dx_version, other_dx, age, sex, payer, disposition FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) AS rn FROM ed_visits
  ) WHERE rn = 1
),
scored AS (
  SELECT v.visit_id, v.facility_id, v.patient_id, v.discharge_at, v.received_at, v.dx, v.dx_version, v.other_dx, v.age, v.sex, v.payer, v.disposition,
  CAST(COALESCE(s.edcnnpa, 0) AS DECIMAL(22,20)) AS edcnnpa,
  CAST(COALESCE(s.edcnpa, 0) AS DECIMAL(22,20)) AS edcnpa,
  CAST(COALESCE(s.epct, 0) AS DECIMAL(22,20)) AS epct,
  CAST(COALESCE(s.noner, 0) AS DECIMAL(22,20)) AS noner,
  CAST(COALESCE(s.alcohol, 0) AS DECIMAL(22,20)) AS alcohol,
  CAST(COALESCE(s.drug, 0) AS DECIMAL(22,20)) AS drug,
  CAST(COALESCE(s.injury, 0) AS DECIMAL(22,20)) AS injury,
  CAST(COALESCE(s.psych, 0) AS DECIMAL(22,20)) AS psych,
  CAST(COALESCE(s.unc, 1) AS DECIMAL(22,20)) AS unc
  FROM latest v LEFT JOIN s0 s ON v.dx = s.dx
)
SELECT CASE WHEN age IS NULL OR age < 0 OR age > 120 THEN NULL WHEN age <= 17 THEN '0-17' WHEN age <= 44 THEN '18-44' WHEN age <= 64 THEN '45-64' ELSE '65+' END AS age_band, CAST(count(*) AS BIGINT) AS visits,
  CAST(SUM(edcnnpa) AS DECIMAL(32,20)) AS sum_edcnnpa,
  CAST(SUM(edcnpa) AS DECIMAL(32,20)) AS sum_edcnpa,
  CAST(SUM(epct) AS DECIMAL(32,20)) AS sum_epct,
  CAST(SUM(noner) AS DECIMAL(32,20)) AS sum_noner,
  CAST(SUM(alcohol) AS DECIMAL(32,20)) AS sum_alcohol,
  CAST(SUM(drug) AS DECIMAL(32,20)) AS sum_drug,
  CAST(SUM(injury) AS DECIMAL(32,20)) AS sum_injury,
  CAST(SUM(psych) AS DECIMAL(32,20)) AS sum_psych,
  CAST(SUM(unc) AS DECIMAL(32,20)) AS sum_unc
FROM scored GROUP BY 1
