-- uses: file_values
WITH overall AS (
    SELECT feature, quantile_cont(value, 0.25) AS low, quantile_cont(value, 0.75) AS high FROM file_values GROUP BY 1
), judged AS (
    SELECT row_id, NOT bool_or(is_outlier) AS passes_own,
           bool_and(NOT isfinite(high - low) OR value BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low))
               AS passes_global,
           count(*) FILTER (isfinite(q1) AND q1 = q3) AS n_flat
    FROM file_values JOIN overall USING (feature)
    GROUP BY row_id
)
SELECT data_year, country, file_id, count(*) AS n_loaded, count(passes_own) AS n_complete,
       count(*) FILTER (passes_own) AS n_kept,
       count(*) FILTER (passes_own AND NOT passes_global) AS n_file_only,
       count(*) FILTER (passes_global AND NOT passes_own) AS n_global_only,
       coalesce(max(n_flat), 0)::INT AS n_flat
FROM foods LEFT JOIN judged USING (row_id)
GROUP BY data_year, country, file_id
