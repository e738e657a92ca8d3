SELECT *, count(*) OVER day AS n_editions
FROM stored_calendar
WHERE effective_date < id_park_day_id
WINDOW day AS (PARTITION BY entity_code, id_park_day_id)
QUALIFY effective_date = max(effective_date) OVER day
