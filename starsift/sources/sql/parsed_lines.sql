-- The non-blank "review_lines" as records, and every top-level field of those that are JSON objects.
-- DuckDB takes NaN, Infinity and trailing commas for JSON, so those are looked for outside of strings.
json_lines AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                        AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'),
                                               '(?i)nan|inf|,\s*[\]}]')
                   THEN line_text::JSON END AS doc
    FROM review_lines WHERE trim(line_text, ' ') != ''
),
line_fields AS (
    SELECT line_id, source_file, field.key AS field_name, field.value,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type,
           CASE WHEN json_type IN ('string', 'number', 'boolean') THEN field.value ->> '$' END AS scalar
    FROM json_lines, json_each(doc) field
    QUALIFY row_number() OVER (PARTITION BY line_id, field.key ORDER BY field.id DESC) = 1
),
parsed AS (
    SELECT line_id, l.source_file,
           max(scalar) FILTER (field_name = 'reviewerID') AS reviewer_id,
           max(scalar) FILTER (field_name = 'asin') AS asin,
           max(scalar) FILTER (field_name = 'reviewText') AS review_text,
           max(scalar) FILTER (field_name = 'summary') AS summary,
           try_cast(max(scalar) FILTER (field_name = 'overall') AS DOUBLE) AS overall,
           try_cast(max((value -> 0)::VARCHAR) FILTER (field_name = 'helpful') AS BIGINT) AS helpful_first,
           max(scalar) FILTER (field_name = 'reviewTime') AS review_time,
           try_cast(max(scalar) FILTER (field_name = 'unixReviewTime' AND try_cast(scalar AS DECIMAL(38, 19)) % 1 = 0)
                    AS BIGINT) AS unix_review_time,
           max(scalar) FILTER (field_name = 'verified') AS verified,
           max(scalar) FILTER (field_name = 'title') AS title,
           max(line_text) FILTER (doc IS NULL) AS corrupt_line
    FROM json_lines l LEFT JOIN line_fields USING (line_id)
    GROUP BY line_id, l.source_file
)
