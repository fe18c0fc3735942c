-- build_icd10_2015_from_staging: reference result in DuckDB SQL over the input tables registered as views.
WITH st AS (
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
)
SELECT * FROM st
