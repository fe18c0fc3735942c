-- export_scores_csv: reference result in DuckDB SQL over the input tables registered as views.
WITH st AS (SELECT dx, CAST(NULL AS VARCHAR) AS dxname, CAST(NULL AS VARCHAR) AS dxshort,
  CAST(xed4 AS DECIMAL(22,20)) AS edcnnpa, CAST(xed3 AS DECIMAL(22,20)) AS edcnpa, CAST(xed2 AS DECIMAL(22,20)) AS epct, CAST(xed1 AS DECIMAL(22,20)) AS noner,
  CAST(alcohol AS DECIMAL(22,20)) AS alcohol, CAST(drug AS DECIMAL(22,20)) AS drug, CAST(injury AS DECIMAL(22,20)) AS injury, CAST(psych AS DECIMAL(22,20)) AS psych,
  CAST(0 AS DECIMAL(22,20)) AS unc
FROM patch_icd9)
SELECT CAST(row_number() OVER (ORDER BY dx COLLATE "C") + 1 AS BIGINT) AS line_no, * FROM st
