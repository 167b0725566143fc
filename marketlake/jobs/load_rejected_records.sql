SELECT drop_folder, file_name, record_no, table_name, reason, bad_column, record_text
FROM {{parsed_records}}
WHERE reason IS NOT NULL
