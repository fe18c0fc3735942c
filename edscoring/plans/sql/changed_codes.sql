-- changed_codes: reference result in DuckDB SQL over the input tables registered as views.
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
n AS (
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
pairs AS (
  SELECT COALESCE(o.dx, w.dx) AS dx,
    COALESCE(w.dx IS NULL, FALSE) AS deleted,
    COALESCE(o.dx IS NULL, FALSE) AS added,
    COALESCE(o.unc = 0 AND w.unc = 1, FALSE) AS cat2uncat,
    COALESCE(o.unc = 1 AND w.unc = 0, FALSE) AS uncat2cat,
    COALESCE((o.unc = 0 AND w.unc = 0) AND (round(w.edcnnpa, 10) <> round(o.edcnnpa, 10) OR round(w.edcnpa, 10) <> round(o.edcnpa, 10) OR round(w.epct, 10) <> round(o.epct, 10) OR round(w.noner, 10) <> round(o.noner, 10)), FALSE) AS ed_score_change,
    COALESCE((o.unc = 0 AND w.unc = 0) AND (round(w.edcnnpa, 10) <> round(o.edcnnpa, 10) OR round(w.edcnpa, 10) <> round(o.edcnpa, 10) OR round(w.epct, 10) <> round(o.epct, 10) OR round(w.noner, 10) <> round(o.noner, 10)) AND (o.edcnnpa + o.edcnpa + o.epct + o.noner) <> 0 AND (w.edcnnpa + w.edcnpa + w.epct + w.noner) = 0, FALSE) AS remove_er_scoring,
    COALESCE((o.unc = 0 AND w.unc = 0) AND (w.alcohol <> o.alcohol OR w.drug <> o.drug OR w.injury <> o.injury OR w.psych <> o.psych), FALSE) AS special_score_change
  FROM built o FULL OUTER JOIN n w ON o.dx = w.dx
)
SELECT * FROM pairs WHERE deleted OR added OR cat2uncat OR uncat2cat OR ed_score_change OR remove_er_scoring OR special_score_change
