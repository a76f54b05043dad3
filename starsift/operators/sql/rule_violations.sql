WITH $curation
SELECT review_id, rule_name, rule_name = first_broken_rule AS is_first
FROM (SELECT *, unnest(broken_rules) AS rule_name FROM ranked WHERE kept)
