WITH entries AS (
    SELECT config_id,
           unnest(['executor_instances', 'executor_cores', 'executor_memory', 'driver_memory',
                   'conf.spark.master', 'conf.spark.yarn.queue', 'conf.spark.dynamicAllocation.enabled']) AS setting,
           unnest([CAST(coalesce(executor_instances, 2) AS VARCHAR), CAST(coalesce(executor_cores, 2) AS VARCHAR),
                   coalesce(executor_memory, '4g'), coalesce(driver_memory, '2g'),
                   coalesce(master, 'yarn'), coalesce(queue, 'default'),
                   CAST(coalesce(dynamic_allocation, false) AS VARCHAR)]) AS value,
           0 AS place
    FROM job_configs
    UNION ALL
    SELECT config_id, 'conf.' || conf_key, conf_value, place
    FROM (SELECT config_id, unnest(extra_conf, recursive := true), generate_subscripts(extra_conf, 1) AS place
          FROM job_configs)
    WHERE conf_key IS NOT NULL
),
requested AS (
    SELECT config_id, setting, first(value ORDER BY place DESC) AS value FROM entries GROUP BY config_id, setting
),
sides AS (
    SELECT run_id, session_id, unnest([r.config_id, s.config_id]) AS config_id, unnest(['wanted', 'actual']) AS side
    FROM statements JOIN client_runs r USING (run_id) JOIN sessions s USING (session_id)
    WHERE r.config_id IN (SELECT config_id FROM job_configs) AND s.config_id IN (SELECT config_id FROM job_configs)
)
SELECT run_id, setting, session_id,
       max(value) FILTER (side = 'wanted') AS wanted_value, max(value) FILTER (side = 'actual') AS actual_value
FROM sides JOIN requested USING (config_id)
GROUP BY run_id, setting, session_id
HAVING wanted_value IS DISTINCT FROM actual_value
