SELECT app, app_size, installs, android_ver,
    CASE WHEN regexp_full_match(app_size, '[0-9]+(\.[0-9]+)?[KMGkmg]')
        THEN try_cast(app_size[:-2] AS DOUBLE) * pow(1024, strpos('KMG', upper(app_size[-1])) - 2)
    END AS size_mb,
    min_installs, os_major, os_minor
FROM typed_listings
WHERE source = 'stored'
