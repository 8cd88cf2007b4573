SELECT * FROM gold_departments
