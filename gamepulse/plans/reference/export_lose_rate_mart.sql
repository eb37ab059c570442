SELECT * FROM {{lose_rate_by_level}}
