SELECT table_name, verdict[1] AS rule, verdict[2] AS column_name,
    count(ingest_seq) FILTER (WHERE verdict[3]) AS violations, violations = 0 AS passed
FROM audit_checks GROUP BY table_name, rule, column_name
