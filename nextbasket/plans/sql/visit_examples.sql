-- Visit examples with segment, label and side.
WITH p AS (__PURCHASES__), __VISIT_EXAMPLES__
SELECT customer_key, segment, active_days, label, split, features FROM vx
