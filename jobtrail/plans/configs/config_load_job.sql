SELECT config_id,
       CASE WHEN len(list_filter(other_keys, lambda k: k LIKE 'gateway.auth.%' OR k LIKE 'gateway.ssl.%'
                                                       OR k LIKE 'spark.%' OR k LIKE 'runner.%')) > 0
                THEN 'unknown_key'
            WHEN NOT coalesce(endpoint LIKE 'http://%' OR endpoint LIKE 'https://%', false) THEN 'bad_endpoint'
            WHEN lower(auth_method) <> 'basic' THEN 'unsupported_auth'
            WHEN username <> '' AND has_password THEN 'valid'
            ELSE 'missing_credentials' END AS verdict,
       coalesce(endpoint, '') AS endpoint, coalesce(auth_method, 'basic') AS auth_method,
       coalesce(username, '') AS username, coalesce(master, 'yarn') AS master,
       coalesce(deploy_mode, 'cluster') AS deploy_mode, coalesce(queue, 'default') AS queue,
       coalesce(dynamic_allocation, false) AS dynamic_allocation,
       coalesce(executor_instances, 2) AS executor_instances, coalesce(executor_cores, 2) AS executor_cores,
       coalesce(executor_memory, '4g') AS executor_memory, coalesce(driver_memory, '2g') AS driver_memory,
       coalesce(reuse_session, true) AS reuse_session
FROM job_configs
