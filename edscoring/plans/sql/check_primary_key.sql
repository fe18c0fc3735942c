-- check_primary_key: reference result in DuckDB SQL over the input tables registered as views.
WITH cat AS (SELECT dx, label FROM code_catalog WHERE catalog = 'icd9_v23'),
rec AS (
  SELECT c.dx, c.label, r.target FROM cat c LEFT JOIN recode_rules r
    ON (r.startswith = 0 AND c.dx = r.original) OR (r.startswith = 1 AND starts_with(c.dx, r.original))
),
fl AS (
  SELECT dx,
    max(CASE WHEN category = 'alcohol' THEN 1 ELSE 0 END) AS alcohol,
    max(CASE WHEN category = 'drug' THEN 1 ELSE 0 END) AS drug,
    max(CASE WHEN category = 'injury' THEN 1 ELSE 0 END) AS injury,
    max(CASE WHEN category = 'psych' THEN 1 ELSE 0 END) AS psych
  FROM special_prefixes WHERE category <> 'ACS' GROUP BY dx
),
built AS (
  SELECT rec.dx, trim(rec.label) AS dxname, trim(rec.label) AS dxshort,
    CAST(COALESCE(w.xed4, 0) AS DECIMAL(22,20)) AS edcnnpa, CAST(COALESCE(w.xed3, 0) AS DECIMAL(22,20)) AS edcnpa,
    CAST(COALESCE(w.xed2, 0) AS DECIMAL(22,20)) AS epct, CAST(COALESCE(w.xed1, 0) AS DECIMAL(22,20)) AS noner,
    CAST(COALESCE(fl.alcohol, 0) AS DECIMAL(22,20)) AS alcohol, CAST(COALESCE(fl.drug, 0) AS DECIMAL(22,20)) AS drug,
    CAST(COALESCE(fl.injury, 0) AS DECIMAL(22,20)) AS injury, CAST(COALESCE(fl.psych, 0) AS DECIMAL(22,20)) AS psych,
    CAST(CASE WHEN w.dx IS NULL THEN 1 ELSE 0 END AS DECIMAL(22,20)) AS unc
  FROM rec LEFT JOIN ed_weights w ON rec.target = w.dx
  LEFT JOIN fl ON starts_with(rec.target, fl.dx)
),
s2009 AS (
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
s2015 AS (
  SELECT json_extract_string(data, '$."discharge_dx"') AS dx,
    json_extract_string(data, '$."Dx_Name"') AS dxname,
    json_extract_string(data, '$."Dx_Short_Name"') AS dxshort,
    CAST(CASE WHEN regexp_extract(data, '"ED_Care_Needed__not_Preventable_"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"ED_Care_Needed__not_Preventable_"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS edcnnpa,
    CAST(CASE WHEN regexp_extract(data, '"ED_Care_Needed__Preventable_Avoi"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"ED_Care_Needed__Preventable_Avoi"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS edcnpa,
    CAST(CASE WHEN regexp_extract(data, '"Emergent__PC_Treatable"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Emergent__PC_Treatable"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS epct,
    CAST(CASE WHEN regexp_extract(data, '"Non_Emergent"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Non_Emergent"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS noner,
    CAST(CASE WHEN regexp_extract(data, '"Alcohol"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Alcohol"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS alcohol,
    CAST(CASE WHEN regexp_extract(data, '"Drug"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Drug"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS drug,
    CAST(CASE WHEN regexp_extract(data, '"Injury"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Injury"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS injury,
    CAST(CASE WHEN regexp_extract(data, '"Psych"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Psych"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS psych,
    CAST(CASE WHEN regexp_extract(data, '"Unclassified"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Unclassified"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS unc
  FROM staged_sheets WHERE id = 3
),
s10 AS (
  SELECT json_extract_string(data, '$."icd10cm"') AS dx,
    json_extract_string(data, '$."desc_long"') AS dxname,
    json_extract_string(data, '$."desc_short"') AS dxshort,
    CAST(CASE WHEN regexp_extract(data, '"ED_Care_Needed__not_Preventable_"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"ED_Care_Needed__not_Preventable_"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS edcnnpa,
    CAST(CASE WHEN regexp_extract(data, '"ED_Care_Needed__Preventable_Avoi"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"ED_Care_Needed__Preventable_Avoi"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS edcnpa,
    CAST(CASE WHEN regexp_extract(data, '"Emergent__PC_Treatable"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Emergent__PC_Treatable"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS epct,
    CAST(CASE WHEN regexp_extract(data, '"Non_Emergent"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Non_Emergent"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS noner,
    CAST(CASE WHEN regexp_extract(data, '"Alcohol"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Alcohol"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS alcohol,
    CAST(CASE WHEN regexp_extract(data, '"Drug"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Drug"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS drug,
    CAST(CASE WHEN regexp_extract(data, '"Injury"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Injury"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS injury,
    CAST(CASE WHEN regexp_extract(data, '"Psych"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Psych"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS psych,
    CAST(CASE WHEN regexp_extract(data, '"Unclassified"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1) IN ('', 'null') THEN NULL ELSE trim(regexp_extract(data, '"Unclassified"\s*:\s*("[^"]*"|[-+0-9.eE]+|null)', 1), '"') END AS DECIMAL(22,20)) AS unc
  FROM staged_sheets WHERE id = 5
),
p9 AS (SELECT dx, CAST(NULL AS VARCHAR) AS dxname, CAST(NULL AS VARCHAR) AS dxshort,
  CAST(xed4 AS DECIMAL(22,20)) AS edcnnpa, CAST(xed3 AS DECIMAL(22,20)) AS edcnpa, CAST(xed2 AS DECIMAL(22,20)) AS epct, CAST(xed1 AS DECIMAL(22,20)) AS noner,
  CAST(alcohol AS DECIMAL(22,20)) AS alcohol, CAST(drug AS DECIMAL(22,20)) AS drug, CAST(injury AS DECIMAL(22,20)) AS injury, CAST(psych AS DECIMAL(22,20)) AS psych,
  CAST(0 AS DECIMAL(22,20)) AS unc
FROM patch_icd9),
p10 AS (SELECT dx, CAST(NULL AS VARCHAR) AS dxname, CAST(NULL AS VARCHAR) AS dxshort,
  CAST(edcnnpa AS DECIMAL(22,20)) AS edcnnpa, CAST(edcnpa AS DECIMAL(22,20)) AS edcnpa, CAST(epct AS DECIMAL(22,20)) AS epct, CAST(noner AS DECIMAL(22,20)) AS noner,
  CAST(alcohol AS DECIMAL(22,20)) AS alcohol, CAST(drug AS DECIMAL(22,20)) AS drug, CAST(injury AS DECIMAL(22,20)) AS injury, CAST(psych AS DECIMAL(22,20)) AS psych,
  CAST(0 AS DECIMAL(22,20)) AS unc
FROM patch_icd10),
allsets AS (
  SELECT 'icd9_2000' AS score_set, * FROM built
  UNION ALL SELECT 'icd9_2009', * FROM s2009
  UNION ALL SELECT 'icd9_2015', * FROM s2015
  UNION ALL SELECT 'icd10_2015', * FROM s10
  UNION ALL SELECT 'icd9_2017', * FROM p9
  UNION ALL SELECT 'icd10_2017', * FROM p10
)
SELECT score_set, dx, CAST(count(*) AS BIGINT) AS rows FROM allsets GROUP BY score_set, dx
HAVING dx IS NULL OR count(*) > 1
