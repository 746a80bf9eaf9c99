SELECT table_name, ingest_seq, verdict[1] AS rule, verdict[2] AS column_name
FROM audit_checks WHERE verdict[3] AND ingest_seq IS NOT NULL
