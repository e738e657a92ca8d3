SELECT
    entity_code, wait_time_type, pred_dategroupid AS date_group_id, local_hour,
    count(*) AS n_obs,
    count(DISTINCT id_park_day_id) AS n_days,
    avg(target) AS mean_wait,
    sum(target * wgt_geo_decay) / nullif(sum(wgt_geo_decay), 0) AS weighted_mean_wait
FROM feature_uses
WHERE use = 'train'
GROUP BY ALL
