-- rule_table_issues: reference result in DuckDB SQL over the input tables registered as views.
SELECT DISTINCT kind, value FROM (
  SELECT 'invalid_mode' AS kind, original AS value FROM recode_rules WHERE startswith IS NULL OR startswith NOT IN (0, 1)
  UNION ALL
  SELECT 'target_without_weights', target FROM recode_rules r WHERE startswith IN (0, 1) AND NOT EXISTS (SELECT 1 FROM ed_weights w WHERE w.dx = r.target)
  UNION ALL
  SELECT 'weights_without_rule', dx FROM ed_weights w WHERE NOT EXISTS (SELECT 1 FROM recode_rules r WHERE r.startswith IN (0, 1) AND r.target = w.dx)
  UNION ALL
  SELECT 'unknown_category', dx FROM special_prefixes WHERE category IS NOT NULL AND category NOT IN ('alcohol', 'drug', 'injury', 'psych', 'ACS')
)
