-- Summary numbers of the popularity baseline for k = 1..10.
WITH p AS (__PURCHASES__), __POPULARITY_HOLDOUT__, __METRICS__
SELECT k, tp, fp, fn, tn, tn_std, precision, recall, fpr, fpr_std,
       global_precision, global_recall, global_fpr, global_fpr_std FROM metrics
