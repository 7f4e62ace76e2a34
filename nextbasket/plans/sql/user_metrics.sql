-- Per-customer confusion counts and ratios of the popularity baseline at k = 3.
WITH p AS (__PURCHASES__), __POPULARITY_HOLDOUT__, __METRICS__
SELECT customer_key, tp, fp, fn, tn::BIGINT AS tn, tn_std::BIGINT AS tn_std, precision, recall, fpr, fpr_std
FROM pu3 WHERE k = 3
