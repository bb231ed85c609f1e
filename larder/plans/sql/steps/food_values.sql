-- uses: foods
-- One row for each nutrient value that is not missing.
SELECT * FROM foods UNPIVOT (value FOR feature IN ({nutrients})) WHERE NOT isnan(value)
