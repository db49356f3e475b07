-- The forecast files with an accepted name, split into lines.
SELECT file_name[10:-8] AS dealer_id, file_name[-6:-5] AS run,
    string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
FROM forecast_sheets
WHERE regexp_full_match(file_name, '(?s)forecast_.+_M[123]\.csv')
