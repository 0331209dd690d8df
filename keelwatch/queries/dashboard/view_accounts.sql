-- Each saved view with every health row that passes its four lists.
SELECT view_name, selected_account, health.*
FROM dashboard_views, ${account_health} AS health
WHERE (ifnull(len(segments), 0) = 0 OR list_contains(segments, segment))
  AND (ifnull(len(plans), 0) = 0 OR list_contains(plans, plan_tier))
  AND (ifnull(len(regions), 0) = 0 OR list_contains(regions, region))
  AND (ifnull(len(risk_bands), 0) = 0 OR list_contains(risk_bands, churn_risk_band))
