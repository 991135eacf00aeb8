-- Share of alerts per risk level whose transaction carries the rule label.
SELECT CASE WHEN fraud_probability > 0.9 AND NOT isnan(fraud_probability) THEN 'HIGH'
            WHEN fraud_probability > 0.5 AND NOT isnan(fraud_probability) THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
  count(*) AS alerts, count(f.tx_id) AS matched_alerts, count(*) FILTER (f.is_fraudulent_claim = 1) AS labelled_alerts,
  count(*) FILTER (f.is_fraudulent_claim = 1) / nullif(count(f.tx_id), 0)::DOUBLE AS alert_precision
FROM alert_history a LEFT JOIN features f ON a.tx_id = f.tx_id
GROUP BY 1
