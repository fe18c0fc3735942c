-- special_flags: reference result in DuckDB SQL over the input tables registered as views.
SELECT dx,
    max(CASE WHEN category = 'alcohol' THEN 1 ELSE 0 END) AS alcohol,
    max(CASE WHEN category = 'drug' THEN 1 ELSE 0 END) AS drug,
    max(CASE WHEN category = 'injury' THEN 1 ELSE 0 END) AS injury,
    max(CASE WHEN category = 'psych' THEN 1 ELSE 0 END) AS psych
  FROM special_prefixes WHERE category <> 'ACS' GROUP BY dx
