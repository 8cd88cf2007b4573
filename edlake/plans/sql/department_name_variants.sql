SELECT name_key, department, encounters, variants FROM (
    SELECT name_key, department, encounters, count(*) OVER (PARTITION BY name_key) AS variants
    FROM (
        SELECT department,
               regexp_replace(regexp_replace(lower(department), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS name_key,
               count(*) AS encounters
        FROM silver GROUP BY department
    )
) WHERE variants >= 2
