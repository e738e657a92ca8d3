SELECT
    entity_code, wait_time_type,
    count(*) FILTER (use = 'score') AS n_score,
    count(*) FILTER (use = 'blank') AS n_blank,
    count(*) FILTER (use = 'out_of_range') AS n_out_of_range,
    count(*) FILTER (use = 'incomplete') AS n_incomplete,
    count(*) FILTER (use = 'train') AS n_train,
    coalesce(sum(wgt_geo_decay) FILTER (use = 'train'), 0) AS train_weight
FROM feature_uses
GROUP BY ALL
