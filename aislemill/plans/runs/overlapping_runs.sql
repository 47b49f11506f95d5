WITH timed AS (SELECT * FROM {{runs}} WHERE started_at < ended_at)
SELECT a.feed, a.run_id AS run_a, b.run_id AS run_b, a.store,
    greatest(a.started_at, b.started_at) AS overlap_start,
    (epoch_us(least(a.ended_at, b.ended_at)) - epoch_us(overlap_start)) / 1e6 AS overlap_seconds
FROM timed a
JOIN timed b ON a.feed = b.feed AND a.store = b.store AND a.run_id < b.run_id
    AND a.started_at < b.ended_at AND b.started_at < a.ended_at
