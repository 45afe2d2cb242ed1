-- Typed readings of the valid data lines of hourly raw files.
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
SELECT t AS ts, CASE WHEN length(fl[2]) > 0 THEN fl[2] END AS country, CASE WHEN length(fl[3]) > 0 THEN fl[3] END AS zone_name, CASE WHEN length(fl[4]) > 0 THEN fl[4] END AS zone_id,
       CASE WHEN regexp_full_match(fl[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fl[5] AS DOUBLE) END AS carbon_direct, CASE WHEN regexp_full_match(fl[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fl[6] AS DOUBLE) END AS carbon_lifecycle, CASE WHEN regexp_full_match(fl[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fl[7] AS DOUBLE) END AS cfe_pct, CASE WHEN regexp_full_match(fl[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fl[8] AS DOUBLE) END AS renewable_pct,
       CASE WHEN length(fl[9]) > 0 THEN fl[9] END AS data_source, lower(fl[10]) = 'true' AS is_estimated, CASE WHEN length(fl[11]) > 0 THEN fl[11] END AS estimation_method,
       file_name AS source_file
FROM c
WHERE contains(file_name, 'hourly') AND NOT skipped AND reason IS NULL
