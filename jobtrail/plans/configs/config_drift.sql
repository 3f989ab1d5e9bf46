WITH settings AS (
    SELECT config_id,
           unnest(['master', 'queue', 'dynamic_allocation', 'executor_instances', 'executor_cores',
                   'executor_memory', 'driver_memory', 'reuse_session']) AS setting,
           unnest([coalesce(master, 'yarn'), coalesce(queue, 'default'),
                   CAST(coalesce(dynamic_allocation, false) AS VARCHAR),
                   CAST(coalesce(executor_instances, 2) AS VARCHAR), CAST(coalesce(executor_cores, 2) AS VARCHAR),
                   coalesce(executor_memory, '4g'), coalesce(driver_memory, '2g'),
                   CAST(coalesce(reuse_session, true) AS VARCHAR)]) AS value
    FROM job_configs
    UNION ALL
    SELECT config_id, 'extra_conf.' || entry.conf_key, first(entry.conf_value ORDER BY place DESC)
    FROM (SELECT config_id, unnest(extra_conf) AS entry, generate_subscripts(extra_conf, 1) AS place FROM job_configs)
    WHERE entry.conf_key IS NOT NULL
    GROUP BY ALL
),
versions AS (
    SELECT config_id, workspace,
           lag(config_id) OVER (PARTITION BY workspace ORDER BY saved_at, config_id) AS previous_config_id
    FROM job_configs
)
SELECT v.config_id, setting, workspace, previous_config_id,
       max(value) FILTER (s.config_id = previous_config_id) AS old_value,
       max(value) FILTER (s.config_id = v.config_id) AS new_value
FROM versions v JOIN settings s ON s.config_id IN (v.config_id, v.previous_config_id)
WHERE previous_config_id IS NOT NULL
GROUP BY v.config_id, setting, workspace, previous_config_id
HAVING old_value IS DISTINCT FROM new_value
