-- facility_special_category_surges: reference result in DuckDB SQL over the input tables registered as views.
WITH vf_lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM score_files WHERE file_name IN ('2015_icd9_update.csv', '2015_icd10_update.csv')
), vf_fields AS (
  SELECT file_name, line_no, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
  FROM vf_lines WHERE line_no > 1 AND text <> ''
), vf AS (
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
  FROM vf_fields
),
lv AS (
  SELECT * FROM ed_visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC) = 1
), sv AS (
  SELECT v.*, CAST(COALESCE(s.edcnnpa, 0) AS DECIMAL(22,20)) AS edcnnpa, CAST(COALESCE(s.edcnpa, 0) AS DECIMAL(22,20)) AS edcnpa, CAST(COALESCE(s.epct, 0) AS DECIMAL(22,20)) AS epct, CAST(COALESCE(s.noner, 0) AS DECIMAL(22,20)) AS noner, CAST(COALESCE(s.alcohol, 0) AS DECIMAL(22,20)) AS alcohol, CAST(COALESCE(s.drug, 0) AS DECIMAL(22,20)) AS drug, CAST(COALESCE(s.injury, 0) AS DECIMAL(22,20)) AS injury, CAST(COALESCE(s.psych, 0) AS DECIMAL(22,20)) AS psych, CAST(COALESCE(s.unc, 1) AS DECIMAL(22,20)) AS unc
  FROM lv v LEFT JOIN vf s ON v.dx = s.dx
    AND s.file_name = CASE v.dx_version WHEN 9 THEN '2015_icd9_update.csv' WHEN 10 THEN '2015_icd10_update.csv' END
), days AS (
  SELECT facility_id, CAST(discharge_at AS DATE) AS day, sum(alcohol) AS alcohol, sum(drug) AS drug, sum(injury) AS injury, sum(psych) AS psych
  FROM sv GROUP BY ALL
), calendar AS (
  SELECT facility_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days GROUP BY facility_id
), filled AS (
  SELECT facility_id, day, coalesce(alcohol, 0) AS alcohol, coalesce(drug, 0) AS drug, coalesce(injury, 0) AS injury, coalesce(psych, 0) AS psych
  FROM calendar LEFT JOIN days USING (facility_id, day)
), long AS (UNPIVOT filled ON alcohol, drug, injury, psych INTO NAME category VALUE total),
compared AS (
  SELECT facility_id, category, day, total, avg(CAST(total AS DOUBLE)) OVER w AS baseline_mean,
    stddev_samp(CAST(total AS DOUBLE)) OVER w AS sd, min(total) OVER w AS lo, max(total) OVER w AS hi, count(*) OVER w AS n
  FROM long WINDOW w AS (PARTITION BY facility_id, category ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT facility_id, category, day, CAST(total AS DECIMAL(32,20)) AS total, baseline_mean,
  CASE WHEN lo = hi THEN 0.0 ELSE sd END AS baseline_sd,
  CASE WHEN lo <> hi THEN (CAST(total AS DOUBLE) - baseline_mean) / sd END AS excess
FROM compared WHERE total > 0 AND n = 28
