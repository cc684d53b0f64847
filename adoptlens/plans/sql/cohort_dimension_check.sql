-- Problems found in the cohort dimension, one row per row and problem.
SELECT package, problem FROM (
  SELECT package, 'duplicate_package' AS problem FROM cohort c
  WHERE (SELECT COUNT(*) FROM cohort d WHERE d.package = c.package) > 1
  UNION ALL SELECT package, 'null_category' FROM cohort WHERE category IS NULL
  UNION ALL SELECT package, 'unknown_category' FROM cohort
    WHERE category IS NOT NULL AND category NOT IN ('llm_sdk', 'framework', 'vector_rag', 'infra', 'baseline')
  UNION ALL SELECT package, 'package_whitespace' FROM cohort WHERE regexp_matches(package, '^\s|\s$')
  UNION ALL SELECT package, 'label_whitespace' FROM cohort WHERE regexp_matches(label, '^\s|\s$'))
