-- Frequency index of the soil and wilderness categories.
WITH c AS (
  SELECT 'soil_type' AS "column", soil_type AS value, count(*) AS rows FROM cover_type WHERE soil_type IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'wild_type', wild_type, count(*) FROM cover_type WHERE wild_type IS NOT NULL GROUP BY 2
)
SELECT "column", value, rows, (row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) - 1)::INTEGER AS idx FROM c
