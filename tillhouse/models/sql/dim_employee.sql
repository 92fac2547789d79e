SELECT md5(employee_id) AS employee_sk, employee_id, employee_name, role, store_id, hire_date FROM stg_employees
