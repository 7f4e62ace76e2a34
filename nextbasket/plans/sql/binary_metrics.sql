-- Metrics per segment of the score active_days / 28 at threshold 0.25.
WITH p AS (__PURCHASES__), __VISIT_EXAMPLES__,
s AS (SELECT segment, label, active_days / 28.0 AS score FROM vx),
c AS (SELECT segment, count(*) AS n,
             count(*) FILTER (WHERE label = 1 AND score >= 0.25) AS tp, count(*) FILTER (WHERE label = 0 AND score >= 0.25) AS fp,
             count(*) FILTER (WHERE label = 0 AND score < 0.25) AS tn, count(*) FILTER (WHERE label = 1 AND score < 0.25) AS fn
      FROM s GROUP BY 1),
a AS (SELECT x.segment, avg(CASE WHEN x.score > y.score THEN 1.0 WHEN x.score = y.score THEN 0.5 ELSE 0.0 END) AS auc
      FROM s x JOIN s y ON x.segment = y.segment AND x.label = 1 AND y.label = 0 GROUP BY 1),
m AS (SELECT c.*, (tp + tn) / n AS accuracy, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall, a.auc
      FROM c LEFT JOIN a USING (segment))
SELECT segment, n, tp, fp, tn, fn, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1, auc FROM m
