-- The calendar columns that other statements use. Holidays are six fixed days, Good Friday and Easter Monday.
WITH days AS (
    SELECT DATE '2023-01-01' + range::INT AS date, [DATE '2023-04-09', DATE '2024-03-31', DATE '2025-04-20'] AS easters
    FROM range(1096)
)
SELECT strftime(date, '%Y%m%d')::INT AS date_sk, date, year(date)::INT AS year, quarter(date)::INT AS quarter,
       isodow(date) > 5 AS is_weekend,
       strftime(date, '%m-%d') IN ('01-01', '05-01', '06-12', '10-01', '12-25', '12-26')
           OR list_has_any(easters, [date + 2, date - 1]) AS is_public_holiday
FROM days
