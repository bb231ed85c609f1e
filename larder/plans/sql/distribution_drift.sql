-- uses: record_values
WITH edges AS (
    SELECT feature, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted
        FROM record_values
        WHERE in_baseline AND value IS NOT NULL
        GROUP BY feature
    )
), counts AS (
    SELECT request_day, in_baseline, feature, bucket, count(*) AS n_records, count(*) FILTER (own = bucket) AS n_inside
    FROM (
        SELECT *, unnest(range(11)) AS bucket,
               if(value IS NULL, 10, coalesce(len([edge FOR edge IN edges IF edge < value]), 0)) AS own
        FROM record_values LEFT JOIN edges USING (feature)
    )
    GROUP BY request_day, in_baseline, feature, bucket
), shares AS (
    SELECT *, (n_inside + 1) / (n_records + 11) AS today,
           (sum(n_inside) FILTER (in_baseline) OVER peers + 1) / (sum(n_records) FILTER (in_baseline) OVER peers + 11)
               AS baseline
    FROM counts
    WINDOW peers AS (PARTITION BY feature, bucket)
)
SELECT request_day, feature, n_records, sum((today - baseline) * ln(today / baseline)) AS stability_index
FROM shares
GROUP BY request_day, feature, n_records
