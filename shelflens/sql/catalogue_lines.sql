-- Every line of app_csv_lines with the values of its fields.
SELECT *,
    line_no <> 1 AND trim(line_text, ' ') <> '' AS is_record,
    list_transform(
        regexp_extract_all(',' || line_text, ',("(?:\\"|[^"])*[^,]*|[^,]*)', 1),
        lambda field: nullif(
            CASE WHEN regexp_full_match(replace(field, '\"', '_'), '"[^"]*"?')
                THEN replace(regexp_extract(field, '^"((?:\\"|[^"])*)', 1), '\"', '"')
                ELSE field END,
            '')
    ) AS fields
FROM app_csv_lines
