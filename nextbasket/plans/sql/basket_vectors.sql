-- Weighted mean of the given group vectors per customer.
WITH p AS (__PURCHASES__), __CONTENT_WEIGHTS__, __BASKETS__
SELECT customer_key, vector FROM bv
