WITH $curation,
arrivals AS (
    SELECT *, received_at > min(received_at) OVER (PARTITION BY review_id) AS is_resent,
           if(first_broken_rule IS NULL, make_timestamp(epoch_us(received_at))::DATE - review_date, NULL) AS delay
    FROM tested
)
SELECT source_file, count(*) AS records, count(first_broken_rule) AS invalid_records,
       count(*) FILTER (is_resent) AS resent_records, count(*) FILTER (delay > 7) AS late_records,
       count(DISTINCT review_date) FILTER (delay > 7) AS late_dates, max(delay)::INTEGER AS max_delay_days
FROM arrivals GROUP BY ALL
