SELECT DISTINCT ON (id) * FROM erp_orders ORDER BY id, run_date DESC, @time(updated_at) DESC NULLS LAST, record_no DESC
