SELECT label, precision, recall, f1, support FROM (
    SELECT *,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0
    FROM (SELECT count(*) FILTER (WHERE admitted = 1 AND prediction = 1)::DOUBLE AS tp,
                 count(*) FILTER (WHERE admitted = 0 AND prediction = 1)::DOUBLE AS fp,
                 count(*) FILTER (WHERE admitted = 1 AND prediction = 0)::DOUBLE AS fn,
                 count(*) FILTER (WHERE admitted = 0 AND prediction = 0)::DOUBLE AS tn
          FROM stand_in)
) c,
LATERAL (
    SELECT * FROM (VALUES
        ('0', p0, r0, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END, CAST(tn + fp AS BIGINT)),
        ('1', p1, r1, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END, CAST(tp + fn AS BIGINT)),
        ('accuracy', NULL, NULL, (tp + tn) / (tp + fp + fn + tn), CAST(tp + fp + fn + tn AS BIGINT)),
        ('macro avg', (p0 + p1) / 2, (r0 + r1) / 2,
            ((CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END) + (CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END)) / 2,
            CAST(tp + fp + fn + tn AS BIGINT)),
        ('weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / (tp + fp + fn + tn), (r0 * (tn + fp) + r1 * (tp + fn)) / (tp + fp + fn + tn),
            ((CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END) * (tn + fp) + (CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END) * (tp + fn)) / (tp + fp + fn + tn),
            CAST(tp + fp + fn + tn AS BIGINT))
    ) v(label, precision, recall, f1, support)
)
