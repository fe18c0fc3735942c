-- score_totals: reference result in DuckDB SQL over the input tables registered as views.
WITH n AS (SELECT dx, CAST(NULL AS VARCHAR) AS dxname, CAST(NULL AS VARCHAR) AS dxshort,
  CAST(edcnnpa AS DECIMAL(22,20)) AS edcnnpa, CAST(edcnpa AS DECIMAL(22,20)) AS edcnpa, CAST(epct AS DECIMAL(22,20)) AS epct, CAST(noner AS DECIMAL(22,20)) AS noner,
  CAST(alcohol AS DECIMAL(22,20)) AS alcohol, CAST(drug AS DECIMAL(22,20)) AS drug, CAST(injury AS DECIMAL(22,20)) AS injury, CAST(psych AS DECIMAL(22,20)) AS psych,
  CAST(0 AS DECIMAL(22,20)) AS unc
FROM patch_icd10)
SELECT CAST(SUM(edcnnpa) AS DECIMAL(32,20)) AS sum_edcnnpa, CAST(SUM(edcnpa) AS DECIMAL(32,20)) AS sum_edcnpa, CAST(SUM(epct) AS DECIMAL(32,20)) AS sum_epct, CAST(SUM(noner) AS DECIMAL(32,20)) AS sum_noner, CAST(SUM(alcohol) AS DECIMAL(32,20)) AS sum_alcohol, CAST(SUM(drug) AS DECIMAL(32,20)) AS sum_drug, CAST(SUM(injury) AS DECIMAL(32,20)) AS sum_injury, CAST(SUM(psych) AS DECIMAL(32,20)) AS sum_psych, CAST(SUM(unc) AS DECIMAL(32,20)) AS sum_unc FROM n
