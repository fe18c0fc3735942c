-- changed_codes_icd10_2015_2017: reference result in DuckDB SQL over the input tables registered as views.
WITH o0 AS (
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
n AS (SELECT dx, CAST(NULL AS VARCHAR) AS dxname, CAST(NULL AS VARCHAR) AS dxshort,
  CAST(edcnnpa AS DECIMAL(22,20)) AS edcnnpa, CAST(edcnpa AS DECIMAL(22,20)) AS edcnpa, CAST(epct AS DECIMAL(22,20)) AS epct, CAST(noner AS DECIMAL(22,20)) AS noner,
  CAST(alcohol AS DECIMAL(22,20)) AS alcohol, CAST(drug AS DECIMAL(22,20)) AS drug, CAST(injury AS DECIMAL(22,20)) AS injury, CAST(psych AS DECIMAL(22,20)) AS psych,
  CAST(0 AS DECIMAL(22,20)) AS unc
FROM patch_icd10),
pairs AS (
  SELECT COALESCE(o.dx, w.dx) AS dx,
    COALESCE(w.dx IS NULL, FALSE) AS deleted,
    COALESCE(o.dx IS NULL, FALSE) AS added,
    COALESCE(o.unc = 0 AND w.unc = 1, FALSE) AS cat2uncat,
    COALESCE(o.unc = 1 AND w.unc = 0, FALSE) AS uncat2cat,
    COALESCE((o.unc <> 1 AND w.unc <> 1) AND (round(w.edcnnpa, 10) <> round(o.edcnnpa, 10) OR round(w.edcnpa, 10) <> round(o.edcnpa, 10) OR round(w.epct, 10) <> round(o.epct, 10) OR round(w.noner, 10) <> round(o.noner, 10)), FALSE) AS ed_score_change,
    COALESCE((o.unc <> 1 AND w.unc <> 1) AND (round(w.edcnnpa, 10) <> round(o.edcnnpa, 10) OR round(w.edcnpa, 10) <> round(o.edcnpa, 10) OR round(w.epct, 10) <> round(o.epct, 10) OR round(w.noner, 10) <> round(o.noner, 10)) AND (o.edcnnpa + o.edcnpa + o.epct + o.noner) <> 0 AND (w.edcnnpa + w.edcnpa + w.epct + w.noner) = 0, FALSE) AS remove_er_scoring,
    COALESCE((o.unc <> 1 AND w.unc <> 1) AND (w.alcohol <> o.alcohol OR w.drug <> o.drug OR w.injury <> o.injury OR w.psych <> o.psych), FALSE) AS special_score_change
  FROM o0 o FULL OUTER JOIN n w ON o.dx = w.dx
)
SELECT * FROM pairs WHERE deleted OR added OR cat2uncat OR uncat2cat OR ed_score_change OR remove_er_scoring OR special_score_change
