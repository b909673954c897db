WITH split AS (
    SELECT file_id, regexp_split_to_array(body, '\r\n|\n|\r') AS pieces FROM text_files
), numbered AS (
    SELECT file_id, len(pieces) AS last_no, generate_subscripts(pieces, 1)::INT AS line_no,
           unnest(pieces) AS line
    FROM split
)
SELECT file_id, line_no, line FROM numbered WHERE line_no < last_no OR line <> ''
