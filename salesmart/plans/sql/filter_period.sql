SELECT * FROM stg_date WHERE year = 2025 AND quarter = 3
