WITH entries AS (
    SELECT config_id, unnest(['spark.master', 'spark.yarn.queue', 'spark.dynamicAllocation.enabled']) AS conf_key,
           unnest([coalesce(master, 'yarn'), coalesce(queue, 'default'),
                   CAST(coalesce(dynamic_allocation, false) AS VARCHAR)]) AS conf_value,
           0 AS place
    FROM job_configs
    UNION ALL
    SELECT config_id, unnest(extra_conf, recursive := true), generate_subscripts(extra_conf, 1)
    FROM job_configs
),
members AS (
    SELECT config_id, conf_key,
           to_json(conf_key) || ':' || coalesce(CAST(to_json(conf_value) AS VARCHAR), 'null') AS member
    FROM entries
    WHERE conf_key IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY config_id, conf_key)
),
conf AS (
    SELECT config_id, string_agg(member, ',' ORDER BY conf_key) AS members FROM members GROUP BY config_id
)
SELECT config_id,
       '{"kind":"pyspark","driverMemory":' || to_json(coalesce(driver_memory, '2g'))
       || ',"executorMemory":' || to_json(coalesce(executor_memory, '4g'))
       || ',"executorCores":' || coalesce(executor_cores, 2)
       || ',"numExecutors":' || coalesce(executor_instances, 2)
       || ',"conf":{' || members || '}}' AS request_json
FROM job_configs JOIN conf USING (config_id)
WHERE  CASE WHEN len(list_filter(other_keys, lambda k: k LIKE 'gateway.auth.%' OR k LIKE 'gateway.ssl.%'
                                                       OR k LIKE 'spark.%' OR k LIKE 'runner.%')) > 0
                THEN 'unknown_key'
            WHEN NOT coalesce(endpoint LIKE 'http://%' OR endpoint LIKE 'https://%', false) THEN 'bad_endpoint'
            WHEN lower(auth_method) <> 'basic' THEN 'unsupported_auth'
            WHEN username <> '' AND has_password THEN 'valid'
            ELSE 'missing_credentials' END = 'valid'
