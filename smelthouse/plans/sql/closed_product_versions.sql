-- Raw product versions with the day before their successor starts.
SELECT *, lead(prd_start_dt::DATE) OVER succession - 1 AS derived_end
FROM crm_prd_info
WINDOW succession AS (
    PARTITION BY upper(rtrim(prd_key, ' '))
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
        prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST
)
