-- One row per customer and group with summed amount, latest time and line count.
WITH p AS (__PURCHASES__)
SELECT customer_key, group_id, sum(amount) AS amount, max(ts) AS last_ts, count(*) AS n_lines
FROM p GROUP BY 1, 2
