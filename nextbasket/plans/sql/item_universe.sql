-- Distinct groups in the baseline's truth, predictions and either.
WITH p AS (__PURCHASES__), __POPULARITY_HOLDOUT__
SELECT (SELECT count(DISTINCT group_id) FROM truth) AS n_truth,
       (SELECT count(DISTINCT group_id) FROM pred) AS n_predicted, (SELECT m FROM universe) AS universe
