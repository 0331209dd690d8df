SELECT * EXCLUDE (start_date, renewal_date, start_day, renewal_day),
       start_day AS start_date,
       renewal_day AS renewal_date,
       (renewal_day - DATE '2025-06-01')::INTEGER AS days_to_renewal,
       (DATE '2025-06-01' - start_day)::INTEGER AS tenure_days
FROM ${dated_accounts}
WHERE account_id IS NOT NULL
