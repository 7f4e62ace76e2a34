-- Summary numbers of the popularity baseline at k = 3.
WITH p AS (__PURCHASES__), __POPULARITY_HOLDOUT__, __METRICS__
SELECT tp, fp, fn, tn, tn_std, precision, recall, fpr, fpr_std,
       global_precision, global_recall, global_fpr, global_fpr_std FROM metrics WHERE k = 3
