-- Truth and top-3 pairs of the popularity baseline marked tp, fn or fp.
WITH p AS (__PURCHASES__), __POPULARITY_HOLDOUT__
SELECT coalesce(t.customer_key, pr.customer_key) AS customer_key, coalesce(t.group_id, pr.group_id) AS group_id,
       t.customer_key IS NOT NULL AS in_truth, pr.customer_key IS NOT NULL AS in_top_k,
       CASE WHEN t.customer_key IS NOT NULL AND pr.customer_key IS NOT NULL THEN 'tp'
            WHEN t.customer_key IS NOT NULL THEN 'fn' ELSE 'fp' END AS outcome
FROM truth t FULL OUTER JOIN (SELECT * FROM pred WHERE rank <= 3) pr
  ON t.customer_key = pr.customer_key AND t.group_id = pr.group_id
