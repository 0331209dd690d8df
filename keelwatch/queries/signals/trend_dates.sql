-- The 90 dates that end at the as-of date.
SELECT DATE '2025-06-01' - age::INTEGER AS trend_date
FROM range(90) AS ages (age)
