-- The lines of each delivery's three files, numbered without blanks and comments.
WITH named AS (
    SELECT DISTINCT *, CASE
        WHEN regexp_matches(path, '(^|/)matrix\.mtx(\.gz)?$') THEN 'matrix'
        WHEN regexp_matches(path, '(^|/)(genes|features)\.tsv(\.gz)?$') THEN 'features'
        WHEN regexp_matches(path, '(^|/)barcodes\.tsv(\.gz)?$') THEN 'barcodes' END AS file
    FROM matrix_file_lines WHERE trim(content, ' ') <> ''
), chosen AS (
    SELECT *, IF(file = 'matrix' AND starts_with(content, '%'), 'comment', file) AS kind
    FROM named WHERE file IS NOT NULL
    QUALIFY path = max(path) OVER (PARTITION BY delivery, file)
)
SELECT *, row_number() OVER (PARTITION BY delivery, kind ORDER BY line_no) AS position,
    CASE WHEN regexp_full_match(content, ' *[0-9]{1,9} +[0-9]{1,9} +[0-9]{1,9} *')
         THEN regexp_extract_all(content, '[0-9]+')::BIGINT[] END AS numbers
FROM chosen
