-- uses: preprocessed
SELECT grade, count(*) AS n_foods, count(*) / sum(count(*)) OVER () AS share,
       avg(sugars_100g) AS mean_sugars, median(fat_carb_ratio) AS median_ratio
FROM preprocessed
GROUP BY grade
