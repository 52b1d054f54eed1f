SELECT * EXCLUDE (table_suffix)
FROM ${flattened}
WHERE table_suffix >= '20210101' AND table_suffix <= '20210107'
