WITH $curation,
windowed AS (
    SELECT first_broken_rule AS broken,
           time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(received_at))) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM tested
)
SELECT window_start, count(*) AS records,
       count(*) FILTER (broken = 'missing_critical_fields') AS missing_fields,
       count(*) FILTER (broken = 'accepted_values_violation') AS bad_values,
       count(*) FILTER (broken = 'future_date') AS future_dates,
       count(*) FILTER (broken = 'null_critical_columns') AS null_ratings,
       count(broken)::DOUBLE / count(*) AS rejection_rate,
       count(broken) >= 3 AND 20 * count(broken) > count(*) AS alert
FROM windowed GROUP BY ALL
