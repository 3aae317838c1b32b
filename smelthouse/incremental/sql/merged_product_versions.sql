-- uses: bronze_products
FROM crm_prd_info ANTI JOIN bronze_products USING (prd_id)
UNION ALL
FROM bronze_products WHERE prd_id IS NOT NULL
