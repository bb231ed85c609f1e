-- The newest version of every file.
SELECT * FROM main.raw_foods ANTI JOIN resent_foods USING (data_year, country, file_id)
UNION ALL BY NAME
SELECT * FROM resent_foods
