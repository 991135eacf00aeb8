-- Per merchant: customers, and those who paid there in the 30 days before their first reported fraud.
WITH p AS (
  SELECT DISTINCT tx_id, user_id, merchant,
    epoch(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END)::BIGINT AS sec
  FROM payments WHERE user_id IS NOT NULL),
f AS (
  SELECT user_id, min(sec) AS first FROM p
  WHERE tx_id IN (SELECT tx_id FROM chargebacks WHERE reason = 'fraud' AND tx_id IS NOT NULL) GROUP BY 1)
SELECT merchant, count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (first - sec BETWEEN 1 AND 2592000) AS later_victims, later_victims / users AS victim_share
FROM p LEFT JOIN f USING (user_id) WHERE sec IS NOT NULL AND merchant IS NOT NULL GROUP BY 1
