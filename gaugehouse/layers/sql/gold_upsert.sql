WITH fresh AS {{gold_1min}}
SELECT * FROM {{gold_with_fresh_rows}}
