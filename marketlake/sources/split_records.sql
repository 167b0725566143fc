-- Each data record of any landed file with its cells as text.
SELECT
    *,
    regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS well_quoted,
    [
        if(field LIKE '"%', replace(substr(field, 2, length(field) - 2), '""', '"'), field)
        FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS cells
FROM csv_records
WHERE record_no > 0
