SELECT line_no, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS subject FROM subject_requests
WHERE regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') <> ''
