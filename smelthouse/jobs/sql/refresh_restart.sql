-- uses: gold_totals delivered_gold_totals
SELECT unnest(['before', 'stopped']) AS phase, * FROM gold_totals
UNION ALL
SELECT 'restarted', * FROM gold_totals WHERE EXISTS (FROM load_bronze WHERE status = 'failed')
UNION ALL
SELECT 'restarted', * FROM delivered_gold_totals WHERE NOT EXISTS (FROM load_bronze WHERE status = 'failed')
