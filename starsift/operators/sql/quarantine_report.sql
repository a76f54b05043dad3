WITH $curation
SELECT rejection_reason, count(*) AS row_count FROM quarantined GROUP BY ALL
