-- One row per school and unbroken series of runs with the same identity, gaps filled from the runs before, then after.
WITH s AS (
  SELECT CASE WHEN regexp_full_match(ope_id, '[0-9]+') AND length(ope_id) < 8 THEN lpad(ope_id, 8, '0') ELSE ope_id END AS school, processed_timestamp AS run, ingestion_timestamp,
         nullif(upper(trim(regexp_replace(school_name, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')), '') AS school_name,
         nullif(upper(trim(regexp_replace(state_code, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')), '') AS state_code,
         nullif(upper(trim(regexp_replace(substring(zip_code, 1, 5), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')), '') AS zip5,
         nullif(upper(trim(regexp_replace(school_type, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')), '') AS school_type
  FROM loan_records WHERE ope_id IS NOT NULL AND processed_timestamp IS NOT NULL
), last AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY school, run ORDER BY ingestion_timestamp DESC,
    school_name DESC NULLS LAST, state_code DESC NULLS LAST, zip5 DESC NULLS LAST, school_type DESC NULLS LAST) = 1
), filled AS (
  SELECT school, run,
         coalesce(last_value(school_name IGNORE NULLS) OVER before, first_value(school_name IGNORE NULLS) OVER after) AS school_name,
         coalesce(last_value(state_code IGNORE NULLS) OVER before, first_value(state_code IGNORE NULLS) OVER after) AS state_code,
         coalesce(last_value(zip5 IGNORE NULLS) OVER before, first_value(zip5 IGNORE NULLS) OVER after) AS zip5,
         coalesce(last_value(school_type IGNORE NULLS) OVER before, first_value(school_type IGNORE NULLS) OVER after) AS school_type
  FROM last
  WINDOW before AS (PARTITION BY school ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY school ORDER BY run ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), marked AS (
  SELECT *, CASE WHEN row(school_name, state_code, zip5, school_type) IS NOT DISTINCT FROM lag(row(school_name, state_code, zip5, school_type)) OVER w
                  AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS starts
  FROM filled WINDOW w AS (PARTITION BY school ORDER BY run)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY school ORDER BY run) AS period FROM marked
)
SELECT school AS ope_id, any_value(school_name) AS school_name, any_value(state_code) AS state_code, any_value(zip5) AS zip5, any_value(school_type) AS school_type,
       min(run) AS valid_from, lead(min(run)) OVER (PARTITION BY school ORDER BY period) AS valid_to, count(*) AS runs
FROM numbered GROUP BY school, period
