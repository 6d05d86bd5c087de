SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM quality
