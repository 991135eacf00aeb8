-- Per UTC arrival day: rows, rows more than 60 s late, rows without an event
-- time and the largest delay in whole seconds rounded down.
WITH tx AS (SELECT DISTINCT tx_id, timestamp, received_at FROM payments),
p AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts,
    epoch_us(received_at) AS r_us
  FROM tx),
d AS (SELECT day, ts, floor((r_us - epoch_us(ts)) / 1000000.0)::BIGINT AS delay FROM p)
SELECT day, count(*)::BIGINT AS rows, count_if(delay > 60)::BIGINT AS late_rows,
  count_if(ts IS NULL)::BIGINT AS unparsed_rows, max(delay)::BIGINT AS max_delay_seconds
FROM d GROUP BY day
