-- All-or-nothing vote load summary under the clean-load rules.
WITH d AS (SELECT DISTINCT vote_id, queue_item_id, user_id, vote_type, vote_value, created_at FROM votes),
f AS (SELECT *, count(*) OVER (PARTITION BY vote_id) AS id_rows,
             row_number() OVER (PARTITION BY queue_item_id, user_id ORDER BY created_at, vote_id) AS key_rank FROM d),
o AS (SELECT CASE WHEN queue_item_id NOT IN (SELECT queue_item_id FROM queue_items) THEN 'orphan_item'
                  WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'orphan_user'
                  WHEN id_rows > 1 THEN 'duplicate_id' WHEN key_rank > 1 THEN 'duplicate_key' ELSE 'loaded' END AS outcome
      FROM f),
s AS (SELECT (SELECT count(*) FROM votes) AS rows_in, count(*) AS rows_distinct,
             count(*) FILTER (WHERE outcome <> 'loaded') AS rows_rejected FROM o)
SELECT rows_in, rows_distinct, rows_rejected, rows_rejected = 0 AS accepted,
       CASE WHEN rows_rejected = 0 THEN rows_distinct ELSE 0 END AS rows_loaded FROM s
