-- Evaluation numbers for k = 1..10 from CTEs truth (customer_key, group_id), pred (+ rank) and universe (m).
ks AS (SELECT unnest(range(1, 11)) AS k),
j AS (SELECT coalesce(t.customer_key, pr.customer_key) AS customer_key, t.customer_key IS NOT NULL AS in_t, pr.rank
      FROM truth t FULL OUTER JOIN (SELECT * FROM pred WHERE rank <= 10) pr
        ON t.customer_key = pr.customer_key AND t.group_id = pr.group_id),
jk AS (SELECT k, customer_key, in_t, coalesce(rank <= k, false) AS in_p FROM j, ks
       WHERE in_t OR coalesce(rank <= k, false)),
pu AS (SELECT k, customer_key, count(*) FILTER (WHERE in_t AND in_p) AS tp,
              count(*) FILTER (WHERE NOT in_t AND in_p) AS fp, count(*) FILTER (WHERE in_t AND NOT in_p) AS fn
       FROM jk GROUP BY 1, 2),
pu2 AS (SELECT *, (tp + fp + fn) * ((SELECT m FROM universe) - 1) AS tn,
               (SELECT m FROM universe) - (tp + fp + fn) AS tn_std FROM pu),
pu3 AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
               CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
               CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr,
               CASE WHEN fp + tn_std > 0 THEN fp / (fp + tn_std) END AS fpr_std FROM pu2),
metrics AS (
SELECT k::INTEGER AS k, sum(tp)::BIGINT AS tp, sum(fp)::BIGINT AS fp, sum(fn)::BIGINT AS fn,
       sum(tn)::BIGINT AS tn, sum(tn_std)::BIGINT AS tn_std,
       avg(coalesce(precision, 0)) AS precision, avg(coalesce(recall, 0)) AS recall,
       avg(coalesce(fpr, 0)) AS fpr, avg(coalesce(fpr_std, 0)) AS fpr_std,
       CASE WHEN sum(tp + fp) > 0 THEN sum(tp) / sum(tp + fp) END AS global_precision,
       CASE WHEN sum(tp + fn) > 0 THEN sum(tp) / sum(tp + fn) END AS global_recall,
       CASE WHEN sum(fp + tn) > 0 THEN sum(fp) / sum(fp + tn) END AS global_fpr,
       CASE WHEN sum(fp + tn_std) > 0 THEN sum(fp) / sum(fp + tn_std) END AS global_fpr_std,
       count(*) AS n_users
FROM pu3 GROUP BY k)
