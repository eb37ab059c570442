SELECT first_date, country, installs, retained_d1, retained_d7,
       first_date + 1 <= (SELECT max(server_date) FROM game_events) AS d1_mature,
       first_date + 7 <= (SELECT max(server_date) FROM game_events) AS d7_mature
FROM {{cohort_retention}}
