-- uses: load_bronze stream_warehouse
FROM stream_warehouse
WHERE NOT EXISTS (FROM load_bronze WHERE status = 'failed')
