SELECT id AS store_id, name AS store_name, city, state, address, phone, manager_name,
       @date(opened_date) AS opened_date, @time(created_at) AS created_at, @time(updated_at) AS updated_at
FROM current_stores
