SELECT 'gender' AS feature,
       (SELECT gender FROM training WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1) AS fill_value,
       (SELECT count(*) FROM training WHERE gender IS NULL) AS n_missing
UNION ALL
SELECT 'race',
       (SELECT race FROM training WHERE race IS NOT NULL GROUP BY race ORDER BY count(*) DESC, race LIMIT 1),
       (SELECT count(*) FROM training WHERE race IS NULL)
UNION ALL
SELECT 'department_id',
       (SELECT CAST(department_id AS VARCHAR) FROM training WHERE department_id IS NOT NULL GROUP BY department_id ORDER BY count(*) DESC, department_id LIMIT 1),
       (SELECT count(*) FROM training WHERE department_id IS NULL)
