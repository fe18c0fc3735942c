-- score_file_admission_fit: reference result in DuckDB SQL over the input tables registered as views.
WITH vf_lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM score_files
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
), counted AS (
  SELECT s.file_name, CAST(v.disposition = 'admitted' AS INTEGER) AS admitted, coalesce(s.edcnnpa, 0) + coalesce(s.edcnpa, 0) AS need
  FROM lv v JOIN vf s ON v.dx = s.dx
  WHERE v.disposition IS NOT NULL AND coalesce(s.edcnnpa, 0) + coalesce(s.edcnpa, 0) + coalesce(s.epct, 0) + coalesce(s.noner, 0) > 0
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY file_name ORDER BY need) + (count(*) OVER (PARTITION BY file_name, need) - 1) / 2 AS place FROM counted
), sums AS (
  SELECT file_name, count(*) AS visits, CAST(sum(admitted) AS BIGINT) AS admitted, sum(place) FILTER (admitted = 1) AS places
  FROM ranked GROUP BY file_name
)
SELECT f.file_name, coalesce(visits, 0) AS visits, coalesce(admitted, 0) AS admitted,
  (places - admitted * (admitted + 1) / 2) / nullif(admitted * (visits - admitted), 0) AS concordance
FROM (SELECT DISTINCT file_name FROM score_files) f LEFT JOIN sums USING (file_name)
