SELECT "date" AS date_key, year, month FROM raw_date_table
