WITH sold AS (
    SELECT s.store_id, employee_id, role, count(DISTINCT order_id) AS orders, coalesce(sum(line_total), 0) AS revenue
    FROM sales s JOIN stg_employees USING (employee_id) WHERE s.store_id IN (SELECT id FROM erp_stores) GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY store_id), 0)::DOUBLE AS revenue_share,
       (SELECT 1 + count(*) FROM sold b WHERE b.store_id = a.store_id AND b.revenue > a.revenue)::INT AS store_rank
FROM sold a
