SELECT row_number() OVER (ORDER BY active_users_30d DESC, engagement)::INTEGER AS position, *
FROM ${account_engagement} AS engagement
QUALIFY position <= 10
