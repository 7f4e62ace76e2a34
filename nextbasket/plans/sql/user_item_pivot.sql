-- Net spend per customer and department, one column per department.
WITH p AS (__PURCHASES__),
d AS (SELECT p.customer_key, g.department, p.amount FROM p JOIN product_groups g USING (group_id))
SELECT u.customer_key,
  coalesce(sum(amount) FILTER (WHERE department = 'Dairy & Eggs'), 0)::DECIMAL(22,2) AS dairy_eggs,
  coalesce(sum(amount) FILTER (WHERE department = 'Bakery'), 0)::DECIMAL(22,2) AS bakery,
  coalesce(sum(amount) FILTER (WHERE department = 'Fresh Produce'), 0)::DECIMAL(22,2) AS fresh_produce,
  coalesce(sum(amount) FILTER (WHERE department = 'Meat & Poultry'), 0)::DECIMAL(22,2) AS meat_poultry,
  coalesce(sum(amount) FILTER (WHERE department = 'Fish & Seafood'), 0)::DECIMAL(22,2) AS fish_seafood,
  coalesce(sum(amount) FILTER (WHERE department = 'Frozen'), 0)::DECIMAL(22,2) AS frozen,
  coalesce(sum(amount) FILTER (WHERE department = 'Pantry'), 0)::DECIMAL(22,2) AS pantry,
  coalesce(sum(amount) FILTER (WHERE department = 'Snacks & Sweets'), 0)::DECIMAL(22,2) AS snacks_sweets,
  coalesce(sum(amount) FILTER (WHERE department = 'Beverages'), 0)::DECIMAL(22,2) AS beverages,
  coalesce(sum(amount) FILTER (WHERE department = 'Spirits & Wine'), 0)::DECIMAL(22,2) AS spirits_wine,
  coalesce(sum(amount) FILTER (WHERE department = 'Tobacco'), 0)::DECIMAL(22,2) AS tobacco,
  coalesce(sum(amount) FILTER (WHERE department = 'Household'), 0)::DECIMAL(22,2) AS household,
  coalesce(sum(amount) FILTER (WHERE department = 'Personal Care'), 0)::DECIMAL(22,2) AS personal_care,
  coalesce(sum(amount) FILTER (WHERE department = 'Baby & Pet'), 0)::DECIMAL(22,2) AS baby_pet
FROM (SELECT DISTINCT customer_key FROM p) u LEFT JOIN d USING (customer_key) GROUP BY u.customer_key
