SELECT park_date, date_group_id, season, season_year
FROM calendar_groups JOIN calendar_seasons USING (basis, park_date)
WHERE basis = 'run'
