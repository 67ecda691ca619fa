SELECT * EXCLUDE (year, event_date, commits), year AS event_year
FROM {{analysed_events}}
