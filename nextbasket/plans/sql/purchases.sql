-- Purchases: valid distinct lines of the receipt feed with their product group.
SELECT line_id, receipt_id, store_id, customer_key, sku_id, group_id, ts, quantity,
       COALESCE(amount, 0) AS amount, loaded_at
FROM (SELECT DISTINCT * FROM receipt_lines
      WHERE customer_key IS NOT NULL AND sku_id IS NOT NULL AND ts IS NOT NULL) l
JOIN (SELECT sku_id, group_id FROM products WHERE group_id IS NOT NULL) p USING (sku_id)
