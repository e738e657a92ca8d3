SELECT entity_code, effective_date, bounds
FROM calendar_bounds
QUALIFY row_number() OVER (PARTITION BY entity_code ORDER BY effective_date DESC, id_park_day_id DESC) = 1
