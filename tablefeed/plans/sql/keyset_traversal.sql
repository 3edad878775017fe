-- Page of every latest-pass row when walking keyset pages of at most 500 rows plus edge ties (DuckDB).
WITH RECURSIVE g AS (
  SELECT rec_id, count(*) AS n, row_number() OVER (ORDER BY rec_id) AS i FROM source_rows WHERE pass_no = 2 AND rec_id > -1 GROUP BY rec_id
), walk AS (
  SELECT i, rec_id, 0 AS page, n AS filled FROM g WHERE i = 1
  UNION ALL
  SELECT g.i, g.rec_id,
    CASE WHEN walk.filled >= 500 THEN walk.page + 1 ELSE walk.page END,
    CASE WHEN walk.filled >= 500 THEN g.n ELSE walk.filled + g.n END
  FROM walk JOIN g ON g.i = walk.i + 1
)
SELECT s.rec_id, s.last_name, CAST(walk.page AS INTEGER) AS page FROM source_rows s JOIN walk USING (rec_id) WHERE s.pass_no = 2
