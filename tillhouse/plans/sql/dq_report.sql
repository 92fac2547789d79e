SELECT test_name, table_name, column_name, sum(failures)::BIGINT AS failures,
       CASE WHEN sum(failures) = 0 THEN 'pass' WHEN test_name = 'not_negative' THEN 'warn' ELSE 'fail' END AS status
FROM tested_values
GROUP BY test_name, table_name, column_name
