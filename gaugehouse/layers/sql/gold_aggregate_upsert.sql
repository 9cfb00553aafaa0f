SELECT * FROM {{gold_upsert}}
