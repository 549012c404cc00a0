-- Row count of the call table against the inclusive bounds 1,000..50,000.
SELECT count(*)::BIGINT AS row_count, 1000::BIGINT AS min_rows, 50000::BIGINT AS max_rows,
       CASE WHEN count(*) < 1000 THEN 'FAIL' WHEN count(*) > 50000 THEN 'WARNING' ELSE 'PASS' END AS status
FROM contacts
