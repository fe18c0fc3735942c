-- catalog_drift: reference result in DuckDB SQL over the input tables registered as views.
WITH st AS (
  SELECT json_extract_string(data, '$."Discharge DX"') AS dx,
    json_extract_string(data, '$."Dx Name"') AS dxname,
    json_extract_string(data, '$."Dx Short Name"') AS dxshort,
    CAST(CASE WHEN regexp_extract(data, '"ED Care Needed, not Preventable/Avoidable"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"ED Care Needed, not Preventable/Avoidable"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS edcnnpa,
    CAST(CASE WHEN regexp_extract(data, '"ED Care Needed, Preventable/Avoidable"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"ED Care Needed, Preventable/Avoidable"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS edcnpa,
    CAST(CASE WHEN regexp_extract(data, '"Emergent, PC Treatable"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Emergent, PC Treatable"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS epct,
    CAST(CASE WHEN regexp_extract(data, '"Non-Emergent"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Non-Emergent"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS noner,
    CAST(CASE WHEN regexp_extract(data, '"Alcohol"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Alcohol"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS alcohol,
    CAST(CASE WHEN regexp_extract(data, '"Drug"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Drug"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS drug,
    CAST(CASE WHEN regexp_extract(data, '"Injury"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Injury"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS injury,
    CAST(CASE WHEN regexp_extract(data, '"Psych"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Psych"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS psych,
    CAST(CASE WHEN regexp_extract(data, '"Unclassified"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Unclassified"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS unc
  FROM staged_sheets WHERE id = 4
),
oc AS (SELECT DISTINCT dx FROM code_catalog WHERE catalog = 'icd9_v23'),
nc AS (SELECT DISTINCT dx FROM code_catalog WHERE catalog = 'icd9_v32')
SELECT
  CAST((SELECT count(*) FROM nc WHERE dx NOT IN (SELECT dx FROM oc)) AS BIGINT) AS added,
  CAST((SELECT count(*) FROM oc WHERE dx NOT IN (SELECT dx FROM nc)) AS BIGINT) AS removed,
  CAST((SELECT count(*) FROM oc WHERE dx NOT IN (SELECT dx FROM nc) AND EXISTS (SELECT 1 FROM st WHERE st.dx = oc.dx AND st.unc <> 1)) AS BIGINT) AS removed_coded
