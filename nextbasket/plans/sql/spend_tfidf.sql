-- Spend TF-IDF per customer and group.
WITH p AS (__PURCHASES__), __CONTENT_WEIGHTS__
SELECT customer_key, group_id, spend, tfidf FROM tf
