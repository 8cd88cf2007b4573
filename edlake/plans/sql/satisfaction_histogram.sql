SELECT department, satisfaction_score, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY department) AS share FROM fact WHERE satisfaction_score IS NOT NULL GROUP BY department, satisfaction_score
