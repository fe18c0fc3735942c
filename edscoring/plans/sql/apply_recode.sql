-- apply_recode: reference result in DuckDB SQL over the input tables registered as views.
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
)
SELECT dx, target FROM rec
