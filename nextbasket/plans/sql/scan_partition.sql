-- Distinct carded lines of December 2025.
SELECT DISTINCT line_id, customer_key, sku_id, ts, amount, strftime(ts, '%Y-%m') AS month
FROM receipt_lines
WHERE customer_key IS NOT NULL AND sku_id IS NOT NULL AND ts IS NOT NULL AND strftime(ts, '%Y-%m') = '2025-12'
