WITH plausible AS (SELECT * FROM clean_observations WHERE observed_wait_time BETWEEN 0 AND 1000),
signs AS (SELECT * FROM plausible WHERE wait_time_type = 'POSTED'),
pairs AS (
    SELECT a.entity_code, a.observed_wait_time AS actual, CASE
        WHEN p.observed_at >= a.observed_at - INTERVAL 30 MINUTE THEN p.observed_wait_time
    END AS posted
    FROM plausible a ASOF LEFT JOIN signs p ON p.entity_code = a.entity_code AND a.observed_at >= p.observed_at
    WHERE a.wait_time_type = 'ACTUAL'
),
ratios AS (
    SELECT entity_code, sum(actual) / nullif(sum(posted), 0) AS ratio FROM pairs WHERE posted IS NOT NULL GROUP BY ALL
)
SELECT
    entity_code, count(*) AS n_actual, count(posted) AS n_pairs, ratio,
    avg(abs(actual - 0.78::DOUBLE * posted)) AS mae_fixed_ratio,
    avg(abs(actual - ratio * posted)) AS mae_own_ratio
FROM pairs JOIN ratios USING (entity_code)
GROUP BY ALL
