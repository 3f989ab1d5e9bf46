WITH valid AS (
    SELECT *, list_filter(extra_conf, lambda entry: entry.conf_key = 'spark.yarn.queue')[-1] AS override
    FROM job_configs
    WHERE CASE WHEN len(list_filter(other_keys, lambda k: k LIKE 'gateway.auth.%' OR k LIKE 'gateway.ssl.%'
                                                          OR k LIKE 'spark.%' OR k LIKE 'runner.%')) > 0
                   THEN 'unknown_key'
               WHEN NOT coalesce(endpoint LIKE 'http://%' OR endpoint LIKE 'https://%', false) THEN 'bad_endpoint'
               WHEN lower(auth_method) <> 'basic' THEN 'unsupported_auth'
               WHEN username <> '' AND has_password THEN 'valid'
               ELSE 'missing_credentials' END = 'valid'
)
SELECT config_id, 'credentials_not_sent' AS warning, auth_method AS value FROM valid WHERE auth_method <> 'basic'
UNION ALL
SELECT config_id, 'deploy_mode_ignored', deploy_mode FROM valid WHERE deploy_mode IS NOT NULL
UNION ALL
SELECT config_id, 'queue_overridden', queue FROM valid
WHERE override IS NOT NULL AND queue <> coalesce(override['conf_value'], 'default')
UNION ALL
SELECT config_id, 'executor_memory_unreadable', executor_memory FROM valid
WHERE NOT regexp_full_match(executor_memory, '[0-9]+[kmgtKMGT][bB]?')
UNION ALL
SELECT config_id, 'driver_memory_unreadable', driver_memory FROM valid
WHERE NOT regexp_full_match(driver_memory, '[0-9]+[kmgtKMGT][bB]?')
