SELECT * FROM {{session_curve}} WHERE country IN (SELECT country FROM dashboard_countries)
