WITH entries AS (
    SELECT config_id, unnest(['spark.master', 'spark.yarn.queue', 'spark.dynamicAllocation.enabled']) AS conf_key,
           unnest([coalesce(master, 'yarn'), coalesce(queue, 'default'),
                   CAST(coalesce(dynamic_allocation, false) AS VARCHAR)]) AS conf_value,
           0 AS place
    FROM job_configs
    UNION ALL
    SELECT config_id, unnest(extra_conf, recursive := true), generate_subscripts(extra_conf, 1)
    FROM job_configs
)
SELECT config_id, conf_key, first(conf_value ORDER BY place DESC) AS conf_value,
       CASE WHEN max(place) = 0 THEN 'base' WHEN min(place) = 0 THEN 'override' ELSE 'extra' END AS origin
FROM entries
WHERE conf_key IS NOT NULL
GROUP BY config_id, conf_key
