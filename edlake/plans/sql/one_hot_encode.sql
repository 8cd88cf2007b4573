SELECT feature, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY num NULLS LAST, category) - 1 AS INTEGER) AS position,
       CAST(count(*) OVER (PARTITION BY feature) AS INTEGER) AS block_size
FROM (
    SELECT DISTINCT 'gender' AS feature, gender AS category, NULL::DOUBLE AS num FROM training WHERE gender IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'race', race, NULL::DOUBLE FROM training WHERE race IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'department_id', CAST(department_id AS VARCHAR), CAST(department_id AS DOUBLE) FROM training WHERE department_id IS NOT NULL
)
