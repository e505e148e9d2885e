-- Every distinct vote row with its load outcome.
WITH d AS (SELECT DISTINCT vote_id, queue_item_id, user_id, vote_type, vote_value, created_at FROM votes),
f AS (SELECT *, count(*) OVER (PARTITION BY vote_id) AS id_rows,
             row_number() OVER (PARTITION BY queue_item_id, user_id ORDER BY created_at, vote_id) AS key_rank,
             min(created_at) OVER (PARTITION BY queue_item_id, user_id) AS first_at
      FROM d)
SELECT vote_id, queue_item_id, user_id, vote_type, vote_value, created_at,
       CASE WHEN queue_item_id NOT IN (SELECT queue_item_id FROM queue_items) THEN 'orphan_item'
            WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'orphan_user'
            WHEN id_rows > 1 THEN 'duplicate_id'
            WHEN key_rank > 1 THEN 'duplicate_key'
            ELSE 'loaded' END AS outcome
FROM f
