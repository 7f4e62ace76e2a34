-- Product groups bought, numbered from 0 by their earliest (ts, line_id).
WITH p AS (__PURCHASES__),
f AS (SELECT group_id, min(ts) AS t FROM p GROUP BY 1),
f2 AS (SELECT f.group_id, f.t, min(p.line_id) AS l FROM f JOIN p ON p.group_id = f.group_id AND p.ts = f.t GROUP BY 1, 2)
SELECT group_id, (row_number() OVER (ORDER BY t, l, group_id) - 1)::INTEGER AS item_id FROM f2
