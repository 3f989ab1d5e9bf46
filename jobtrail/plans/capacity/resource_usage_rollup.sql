WITH configs AS (
    SELECT *, list_filter(extra_conf, lambda entry: entry.conf_key = 'spark.yarn.queue')[-1] AS override,
           coalesce(CASE WHEN override IS NULL THEN queue ELSE override['conf_value'] END, 'default') AS real_queue
    FROM job_configs
),
sizes AS (
    SELECT size, CAST(regexp_extract(size, '[0-9]+') AS DOUBLE)
                 * CASE lower(regexp_extract(size, '[^0-9]'))
                       WHEN 'k' THEN 1 / 1048576 WHEN 'm' THEN 1 / 1024 WHEN 'g' THEN 1 ELSE 1024 END AS gib
    FROM (SELECT DISTINCT unnest([executor_memory, driver_memory, '4g', '2g']) AS size FROM job_configs)
    WHERE regexp_full_match(size, '[0-9]+[kmgtKMGT][bB]?')
),
held AS (
    SELECT real_queue, coalesce(nullif(owner_name, ''), nullif(proxy_user, ''), proxy_user_name, '') AS holder,
           (epoch_us(seen_at) - epoch_us(created_at)) / 3.6e9 AS hours,
           CAST(coalesce(executor_instances, 2) AS BIGINT) * coalesce(executor_cores, 2) AS cores,
           coalesce(executor_instances, 2) * e.gib + d.gib AS gib
    FROM sessions JOIN configs USING (config_id)
    LEFT JOIN sizes e ON e.size = coalesce(executor_memory, '4g')
    LEFT JOIN sizes d ON d.size = coalesce(driver_memory, '2g')
    WHERE created_at < seen_at
),
charged AS (
    SELECT 'account' AS grain, real_queue AS queue, holder AS account, hours, cores, gib FROM held
    UNION ALL SELECT 'queue', real_queue, '', hours, cores, gib FROM held
    UNION ALL SELECT 'total', '', '', hours, cores, gib FROM held
)
SELECT grain, queue, account, count(*) AS n_sessions, count(*) - count(gib) AS n_unsized,
       sum(hours * cores) AS core_hours, coalesce(sum(hours * gib), 0) AS gib_hours
FROM charged
GROUP BY grain, queue, account
