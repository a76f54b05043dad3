-- The built-in theme of the column "text".
CASE WHEN regexp_matches(lower(text), 'delivery|ship|shipping|arrived') THEN 'delivery'
     WHEN regexp_matches(lower(text), 'package|packaging|box|sealed') THEN 'packaging'
     WHEN regexp_matches(lower(text), 'quality|build|material') THEN 'product_quality'
     WHEN regexp_matches(lower(text), 'durable|durability|last|broke') THEN 'durability'
     WHEN regexp_matches(lower(text), 'price|cost|value|expensive|cheap') THEN 'price'
     WHEN regexp_matches(lower(text), 'support|service|refund|seller') THEN 'customer_service'
     WHEN regexp_matches(lower(text), 'easy|use|setup|install') THEN 'usability'
     WHEN regexp_matches(lower(text), 'defect|broken|fault|issue') THEN 'defects'
     ELSE 'other' END
