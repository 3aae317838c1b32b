SELECT *
FROM erp_px_cat_g1v2
WHERE list_bool_or([' ' IN (field[1], field[-1]) FOR field IN [id, cat, subcat, maintenance]])
