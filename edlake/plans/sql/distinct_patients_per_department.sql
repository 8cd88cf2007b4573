SELECT department, count(*) AS encounters, count(DISTINCT patient_id) AS patients FROM fact GROUP BY department
