SELECT config_id,
       CASE WHEN len(list_filter(other_keys, lambda k: k LIKE 'gateway.auth.%' OR k LIKE 'gateway.ssl.%'
                                                       OR k LIKE 'spark.%' OR k LIKE 'runner.%')) > 0
                THEN 'unknown_key'
            WHEN NOT coalesce(endpoint LIKE 'http://%' OR endpoint LIKE 'https://%', false) THEN 'bad_endpoint'
            WHEN lower(auth_method) <> 'basic' THEN 'unsupported_auth'
            WHEN username <> '' AND has_password THEN 'valid'
            ELSE 'missing_credentials' END AS verdict
FROM job_configs
