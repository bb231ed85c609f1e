-- Each request once, with its list of JSON objects, or null if it is malformed.
-- DuckDB also accepts NaN, Infinity and trailing commas, so those are looked for outside the strings.
SELECT * EXCLUDE (document, items),
       CASE WHEN len([1 FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0 THEN items END AS objects
FROM (
    SELECT *, CASE WHEN endpoint = '/predict' THEN [document]
                   WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM (
        SELECT DISTINCT *, CASE
            WHEN NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN try_cast(body AS JSON) END AS document
        FROM predict_requests
    )
)
