WITH seen AS (
    SELECT DISTINCT
        id_entity_code AS entity_code,
        unnest(['pred_dategroupid', 'pred_season', 'pred_season_year']) AS feature,
        unnest([pred_dategroupid, pred_season, pred_season_year]) AS value
    FROM feature_table
)
SELECT
    entity_code, feature, coalesce(value, '__unknown__') AS level,
    row_number() OVER (PARTITION BY entity_code, feature ORDER BY value NULLS LAST)::INT AS code
FROM (SELECT * FROM seen UNION SELECT entity_code, feature, NULL FROM seen)
