-- Naive Bayes weight grid fitted on all purchases.
WITH p AS (__PURCHASES__), train AS (SELECT * FROM p), __NB_WEIGHTS__
SELECT w.i AS target_group, w.j AS feature_group, w.n::BIGINT AS n_examples, w.n_i::BIGINT AS n_target,
       w.m_j::BIGINT AS n_feature, w.c::BIGINT AS n_both, w.weight, bias.bias
FROM w JOIN bias USING (i)
