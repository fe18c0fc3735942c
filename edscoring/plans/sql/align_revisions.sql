-- align_revisions: reference result in DuckDB SQL over the input tables registered as views.
WITH o0 AS (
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
n AS (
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
)
SELECT o.dx AS o_dx, o.dxname AS o_dxname, o.dxshort AS o_dxshort, o.edcnnpa AS o_edcnnpa, o.edcnpa AS o_edcnpa, o.epct AS o_epct, o.noner AS o_noner, o.alcohol AS o_alcohol, o.drug AS o_drug, o.injury AS o_injury, o.psych AS o_psych, o.unc AS o_unc, w.dx AS w_dx, w.dxname AS w_dxname, w.dxshort AS w_dxshort, w.edcnnpa AS w_edcnnpa, w.edcnpa AS w_edcnpa, w.epct AS w_epct, w.noner AS w_noner, w.alcohol AS w_alcohol, w.drug AS w_drug, w.injury AS w_injury, w.psych AS w_psych, w.unc AS w_unc
FROM o0 o FULL OUTER JOIN n w ON o.dx = w.dx
