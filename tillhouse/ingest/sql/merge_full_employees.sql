SELECT DISTINCT ON (id) id, record_no, store_id, role, is_deleted, updated_at,
       min(run_date) OVER (PARTITION BY id) AS first_run_date, run_date AS last_run_date,
       run_date = max(run_date) OVER () AS in_latest_list
FROM erp_employees
ORDER BY id, run_date DESC, @time(updated_at) DESC NULLS LAST, record_no DESC
