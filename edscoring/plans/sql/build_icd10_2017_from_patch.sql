-- build_icd10_2017_from_patch: reference result in DuckDB SQL over the input tables registered as views.
SELECT dx, CAST(NULL AS VARCHAR) AS dxname, CAST(NULL AS VARCHAR) AS dxshort,
  CAST(edcnnpa AS DECIMAL(22,20)) AS edcnnpa, CAST(edcnpa AS DECIMAL(22,20)) AS edcnpa, CAST(epct AS DECIMAL(22,20)) AS epct, CAST(noner AS DECIMAL(22,20)) AS noner,
  CAST(alcohol AS DECIMAL(22,20)) AS alcohol, CAST(drug AS DECIMAL(22,20)) AS drug, CAST(injury AS DECIMAL(22,20)) AS injury, CAST(psych AS DECIMAL(22,20)) AS psych,
  CAST(0 AS DECIMAL(22,20)) AS unc
FROM patch_icd10
