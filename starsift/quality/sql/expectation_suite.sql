WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
),
fitting AS (
    SELECT quality_rules.*
    FROM quality_rules JOIN (DESCRIBE raw_reviews) ON column_name = field_name
    WHERE check_type = 'not_null'
       OR (check_type = 'range' AND column_type IN ('DOUBLE', 'BIGINT'))
       OR (check_type IN ('length', 'one_of') AND column_type = 'VARCHAR')
),
measured AS (
    SELECT *, if(check_type = 'length', length(cell), try_cast(cell AS DOUBLE)) AS amount
    FROM fitting JOIN cells USING (field_name)
),
counts AS (
    SELECT rule_id, (SELECT count(*) FROM raw_reviews) AS checked_rows,
           (SELECT count(*) FROM measured m WHERE m.rule_id = fitting.rule_id AND CASE m.check_type
                WHEN 'not_null' THEN cell IS NULL
                WHEN 'one_of' THEN cell IS NOT NULL AND list_contains(m.allowed_values, cell) IS NOT TRUE
                ELSE isnan(amount) OR amount < m.min_value OR amount > m.max_value END) AS failed_rows
    FROM fitting
)
SELECT rule_id, checked_rows, failed_rows,
       CASE WHEN failed_rows IS NULL THEN 'invalid_rule'
            WHEN failed_rows = 0 THEN 'passed'
            WHEN failed_rows::DOUBLE / checked_rows <= coalesce(max_fail_rate, 0) THEN 'passed'
            ELSE 'failed' END AS status
FROM quality_rules LEFT JOIN counts USING (rule_id)
