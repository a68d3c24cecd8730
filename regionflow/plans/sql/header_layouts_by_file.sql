-- Header text, width, byte-order mark, line endings and data lines of each raw report file.
WITH first AS (
    SELECT file_name,
           regexp_replace(regexp_replace(line, '\r+$', ''), '^' || chr(65279), '') AS header,
           starts_with(line, chr(65279)) AS bom, ends_with(line, chr(13)) AS crlf
    FROM report_lines WHERE line_no = 1
), body AS (
    SELECT file_name, regexp_replace(line, '\r+$', '') AS text FROM report_lines WHERE line_no > 1
)
SELECT f.file_name, f.header, len(string_split(f.header, ','))::INTEGER AS columns, f.bom, f.crlf,
       count(b.text) FILTER (WHERE trim(b.text) <> '' AND b.text <> f.header)::BIGINT AS data_lines
FROM first f LEFT JOIN body b USING (file_name)
GROUP BY f.file_name, f.header, f.bom, f.crlf
