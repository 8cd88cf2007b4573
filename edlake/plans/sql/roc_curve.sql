SELECT NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr UNION ALL SELECT s.score, (SELECT count(*) FROM stand_in t WHERE t.admitted = 0 AND t.score >= s.score) / (SELECT count(*) FROM stand_in WHERE admitted = 0), (SELECT count(*) FROM stand_in t WHERE t.admitted = 1 AND t.score >= s.score) / (SELECT count(*) FROM stand_in WHERE admitted = 1) FROM (SELECT DISTINCT score FROM stand_in) s
