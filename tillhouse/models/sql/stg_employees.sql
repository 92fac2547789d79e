SELECT id AS employee_id, store_id, first_name, last_name, first_name || ' ' || last_name AS employee_name, email, role,
       @date(hired_date) AS hire_date, @flag(is_deleted) AS is_deleted,
       @time(created_at) AS created_at, @time(updated_at) AS updated_at
FROM current_employees
