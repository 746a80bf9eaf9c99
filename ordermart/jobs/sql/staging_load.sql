SELECT * FROM staged_records
