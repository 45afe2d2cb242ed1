-- One row per raw file: name parts, line counts and the header check.
WITH l AS (
    SELECT file_name, line_no, line,
           regexp_replace(regexp_replace(line, '[\r ]+$', ''), '^\x{FEFF}', '') AS body
    FROM raw_csv_lines
),
k AS (
    SELECT *,
           length(body) = 0 OR NOT regexp_matches(body, '^[0-9]') AS skipped,
           regexp_full_match(body, '(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?)(?:,(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?)){10}') AS eleven
    FROM l
),
f AS (
    SELECT *,
           CASE WHEN NOT skipped AND eleven THEN list_transform(
               regexp_extract_all(body, '(?:^|,)("(?:[^"]|"")*"|(?:[^,"][^,]*)?)', 1),
               lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                         THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)
           END AS fl
    FROM k
),
p AS (
    SELECT *,
           CASE WHEN regexp_full_match(fl[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(fl[1], '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(fl[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                THEN try_strptime(fl[1], '%Y-%m-%dT%H:%M:%S.%gZ')
           END AS t,
           list_bool_and(list_transform(fl[5:8], lambda x: x IN ('', 'n/a')
                 OR regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS measures_ok,
           lower(fl[10]) IN ('true', 'false') AS flag_ok
    FROM f
),
c AS (
    SELECT *,
           CASE WHEN skipped THEN NULL
                WHEN fl IS NULL THEN 'field_count'
                WHEN t IS NULL THEN 'bad_time'
                WHEN NOT measures_ok THEN 'bad_number'
                WHEN NOT flag_ok THEN 'bad_flag'
           END AS reason
    FROM p
)
, g AS (
    SELECT file_name, count(*) AS lines,
           count(*) FILTER (WHERE NOT skipped) AS data_lines,
           count(*) FILTER (WHERE NOT skipped AND reason IS NULL) AS valid_lines,
           coalesce(bool_or(line_no = 1 AND skipped AND length(body) > 0), false) AS header_ok
    FROM c
    GROUP BY file_name
)
SELECT file_name, CASE WHEN regexp_matches(file_name, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/_]+)_([0-9]{4})_([A-Za-z]+)( \([0-9]+\))?\.csv$') THEN regexp_extract(file_name, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/_]+)_([0-9]{4})_([A-Za-z]+)( \([0-9]+\))?\.csv$', 1) END AS snapshot, CASE WHEN regexp_matches(file_name, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/_]+)_([0-9]{4})_([A-Za-z]+)( \([0-9]+\))?\.csv$') THEN regexp_extract(file_name, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/_]+)_([0-9]{4})_([A-Za-z]+)( \([0-9]+\))?\.csv$', 2) END AS zone_id, CAST(CASE WHEN regexp_matches(file_name, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/_]+)_([0-9]{4})_([A-Za-z]+)( \([0-9]+\))?\.csv$') THEN regexp_extract(file_name, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/_]+)_([0-9]{4})_([A-Za-z]+)( \([0-9]+\))?\.csv$', 3) END AS INTEGER) AS year,
       CASE WHEN regexp_matches(file_name, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/_]+)_([0-9]{4})_([A-Za-z]+)( \([0-9]+\))?\.csv$') THEN regexp_extract(file_name, '^raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/_]+)_([0-9]{4})_([A-Za-z]+)( \([0-9]+\))?\.csv$', 4) END AS granularity, lines, data_lines, valid_lines, header_ok
FROM g
