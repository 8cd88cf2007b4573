SELECT department, avg(admitted) AS admission_rate FROM silver WHERE department IS NOT NULL AND lower(trim(department)) <> 'nan' GROUP BY department ORDER BY admission_rate DESC NULLS LAST, department
