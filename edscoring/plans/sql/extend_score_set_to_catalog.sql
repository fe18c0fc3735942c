-- extend_score_set_to_catalog: reference result in DuckDB SQL over the input tables registered as views.
WITH s AS (
WITH st AS (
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
SELECT * FROM st
), lacking AS (
  SELECT DISTINCT dx, trim(label, ' ') AS name FROM code_catalog WHERE catalog = 'icd9_v32' AND dx NOT IN (SELECT dx FROM s)
), closest AS (
  SELECT l.dx, max(k) AS shared
  FROM (SELECT dx, unnest(range(3, length(dx) + 1)) AS k FROM lacking) l JOIN s ON left(s.dx, k) = left(l.dx, k) GROUP BY l.dx
), means AS (
  SELECT c.dx, left(c.dx, shared) AS source_prefix, CAST(CAST(round(avg(CAST(coalesce(s.edcnnpa, 0) AS DOUBLE)), 10) AS DECIMAL(12,10)) AS DECIMAL(22,20)) AS edcnnpa, CAST(CAST(round(avg(CAST(coalesce(s.edcnpa, 0) AS DOUBLE)), 10) AS DECIMAL(12,10)) AS DECIMAL(22,20)) AS edcnpa, CAST(CAST(round(avg(CAST(coalesce(s.epct, 0) AS DOUBLE)), 10) AS DECIMAL(12,10)) AS DECIMAL(22,20)) AS epct, CAST(CAST(round(avg(CAST(coalesce(s.noner, 0) AS DOUBLE)), 10) AS DECIMAL(12,10)) AS DECIMAL(22,20)) AS noner, CAST(CAST(round(avg(CAST(coalesce(s.alcohol, 0) AS DOUBLE)), 10) AS DECIMAL(12,10)) AS DECIMAL(22,20)) AS alcohol, CAST(CAST(round(avg(CAST(coalesce(s.drug, 0) AS DOUBLE)), 10) AS DECIMAL(12,10)) AS DECIMAL(22,20)) AS drug, CAST(CAST(round(avg(CAST(coalesce(s.injury, 0) AS DOUBLE)), 10) AS DECIMAL(12,10)) AS DECIMAL(22,20)) AS injury, CAST(CAST(round(avg(CAST(coalesce(s.psych, 0) AS DOUBLE)), 10) AS DECIMAL(12,10)) AS DECIMAL(22,20)) AS psych, CAST(CAST(round(avg(CAST(coalesce(s.unc, 1) AS DOUBLE)), 10) AS DECIMAL(12,10)) AS DECIMAL(22,20)) AS unc
  FROM closest c JOIN s ON starts_with(s.dx, left(c.dx, shared)) GROUP BY ALL
)
SELECT *, CAST(NULL AS VARCHAR) AS source_prefix FROM s
UNION ALL
SELECT l.dx, name, name, coalesce(edcnnpa, 0), coalesce(edcnpa, 0), coalesce(epct, 0), coalesce(noner, 0), coalesce(alcohol, 0), coalesce(drug, 0), coalesce(injury, 0), coalesce(psych, 0), coalesce(unc, 1), source_prefix FROM lacking l LEFT JOIN means USING (dx)
