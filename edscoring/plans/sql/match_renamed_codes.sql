-- match_renamed_codes: reference result in DuckDB SQL over the input tables registered as views.
WITH w AS (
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
)
SELECT * FROM st
), o AS (
  SELECT DISTINCT dx, trim(label, ' ') AS dxname FROM code_catalog WHERE catalog = 'icd9_v23'
), gone AS (
  SELECT dx, dxname, list_distinct(list_transform(regexp_extract_all(coalesce(dxname, ''), '[\pL\pM\p{Nd}]+'), lambda x: lower(x))) AS words
  FROM o WHERE dx NOT IN (SELECT dx FROM w)
), added AS (
  SELECT dx, dxname, list_distinct(list_transform(regexp_extract_all(coalesce(dxname, ''), '[\pL\pM\p{Nd}]+'), lambda x: lower(x))) AS words
  FROM w WHERE dx NOT IN (SELECT dx FROM o)
), pairs AS (
  SELECT g.dx, a.dx AS new_dx, a.dxname AS new_dxname,
    len(list_intersect(g.words, a.words)) / len(list_distinct(list_concat(g.words, a.words))) AS similarity
  FROM gone g, added a WHERE len(list_intersect(g.words, a.words)) > 0
  QUALIFY row_number() OVER (PARTITION BY g.dx ORDER BY similarity DESC, a.dx) = 1
)
SELECT g.dx, g.dxname, new_dx, new_dxname, coalesce(similarity, 0.0) AS similarity FROM gone g LEFT JOIN pairs USING (dx)
