SELECT a.actual, p.predicted, (SELECT count(*) FROM stand_in s WHERE s.admitted = a.actual AND s.prediction = p.predicted) AS rows FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
