-- Weekly cohorts by first activity: users active again in each later week.
WITH a AS (
  SELECT created_by_user_id AS user_id, created_at AS ts FROM sessions UNION ALL
  SELECT user_id, joined_at FROM participants UNION ALL
  SELECT added_by_user_id, queued_at FROM queue_items UNION ALL
  SELECT user_id, created_at FROM votes),
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM a WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
s AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM c JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size
