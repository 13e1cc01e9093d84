SELECT connection_name, engine, jdbc_url,
       coalesce(host, '') <> '' AND port IS NOT NULL AND coalesce(jdbc_url, '') <> '' AND coalesce(secret_ref, '') <> '' AS usable,
       concat_ws(',', CASE WHEN coalesce(host, '') = '' THEN 'host' END, CASE WHEN port IS NULL THEN 'port' END,
                 CASE WHEN coalesce(jdbc_url, '') = '' THEN 'jdbc_url' END,
                 CASE WHEN coalesce(secret_ref, '') = '' THEN 'secret_ref' END) AS missing,
       CAST(coalesce(len(options), 0) AS INTEGER) AS options_count
FROM db_connections
