-- Between quotes, every second stretch of a line lies outside them, and only its commas separate.
SELECT *,
       list_transform(
           string_split(
               array_to_string(
                   list_transform(
                       string_split(line_text, '"'),
                       lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ',', chr(65534)) ELSE s END
                   ), ''),
               chr(65534)),
           ${parts/trim}) AS fields
FROM (${parts/street_file_lines})
WHERE regexp_matches(line_text, '[^\x00-\x20]')
QUALIFY row_number() OVER (PARTITION BY archive_id, entry_path ORDER BY line_no) > 1
