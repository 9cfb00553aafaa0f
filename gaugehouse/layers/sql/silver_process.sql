SELECT * FROM {{silver_projection}}
