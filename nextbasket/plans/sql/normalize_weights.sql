-- Spend TF-IDF scaled to unit length per customer.
WITH p AS (__PURCHASES__), __CONTENT_WEIGHTS__
SELECT customer_key, group_id, weight FROM nw
