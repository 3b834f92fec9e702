-- Every record of every valid message, typed, with where it came from.
WITH m AS (
  SELECT "partition", "offset", "timestamp", value, decode(value) AS raw,
         regexp_replace(decode(value), '\bNaN\b', 'null', 'g') AS fixed
  FROM loan_messages
),
c AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT json_valid(fixed) THEN 'not_json'
              WHEN json_type(fixed) = 'OBJECT' THEN NULL
              WHEN json_type(fixed) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(CAST(json_extract(fixed, '$[*]') AS JSON[]),
                                                             lambda x: json_type(x) = 'OBJECT')), true) THEN NULL
              ELSE 'bad_shape' END AS reason
  FROM m
),
v AS (
  SELECT *, CASE WHEN reason IS NULL THEN
                 CASE WHEN json_type(fixed) = 'OBJECT' THEN 1 ELSE CAST(json_array_length(fixed) AS INTEGER) END
            END AS records
  FROM c
),
recs AS (
  SELECT "partition", "offset", 0 AS pos, CAST(fixed AS JSON) AS rec FROM v WHERE reason IS NULL AND json_type(fixed) = 'OBJECT'
  UNION ALL
  SELECT "partition", "offset", CAST(unnest(range(CAST(json_array_length(fixed) AS BIGINT))) AS INTEGER) AS pos,
         unnest(CAST(json_extract(fixed, '$[*]') AS JSON[])) AS rec
  FROM v WHERE reason IS NULL AND json_type(fixed) = 'ARRAY'
),
parsed AS (
  SELECT "partition", "offset", CAST(pos AS INTEGER) AS position,
    CASE WHEN CASE WHEN TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) = floor(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END IS NULL THEN coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') WHEN CAST(CASE WHEN TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) = floor(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR) LIKE '-%' THEN '-' || (CASE WHEN length(CAST(CASE WHEN TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) = floor(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR)) - 1 >= 7 THEN substr(CAST(CASE WHEN TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) = floor(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR), 2) ELSE lpad(substr(CAST(CASE WHEN TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) = floor(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR), 2), 7, '0') END) ELSE (CASE WHEN length(CAST(CASE WHEN TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) = floor(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR)) >= 8 THEN CAST(CASE WHEN TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) = floor(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR) ELSE lpad(CAST(CASE WHEN TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) = floor(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(coalesce(rec ->> 'ope_id', rec ->> 'nan_ope_id') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR), 8, '0') END) END AS ope_id,
    coalesce(rec ->> 'school_name', rec ->> 'nan_school') AS school_name,
    coalesce(rec ->> 'state_code', rec ->> 'nan_state') AS state_code,
    CASE WHEN regexp_full_match(coalesce(rec ->> 'zip_code', rec ->> 'nan_zip_code'), '[0-9]+') THEN coalesce(rec ->> 'zip_code', rec ->> 'nan_zip_code') ELSE coalesce(CAST(CASE WHEN TRY_CAST(coalesce(rec ->> 'zip_code', rec ->> 'nan_zip_code') AS DECIMAL(38,6)) = floor(TRY_CAST(coalesce(rec ->> 'zip_code', rec ->> 'nan_zip_code') AS DECIMAL(38,6))) THEN CAST(TRY_CAST(coalesce(rec ->> 'zip_code', rec ->> 'nan_zip_code') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS VARCHAR), coalesce(rec ->> 'zip_code', rec ->> 'nan_zip_code')) END AS zip_code,
    coalesce(rec ->> 'school_type', rec ->> 'nan_school_type') AS school_type,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'subsidized_recipients') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'subsidized_recipients') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'subsidized_recipients') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS subsidized_recipients,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'subsidized_loans_originated_count') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'subsidized_loans_originated_count') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'subsidized_loans_originated_count') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS subsidized_loans_originated_count,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'subsidized_loans_originated_amount') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'subsidized_loans_originated_amount') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'subsidized_loans_originated_amount') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS BIGINT) AS subsidized_loans_originated_amount,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'subsidized_disbursements_count') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'subsidized_disbursements_count') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'subsidized_disbursements_count') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS subsidized_disbursements_count,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'subsidized_disbursements_amount') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'subsidized_disbursements_amount') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'subsidized_disbursements_amount') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS BIGINT) AS subsidized_disbursements_amount,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'unsubsidized_recipients') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'unsubsidized_recipients') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'unsubsidized_recipients') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS unsubsidized_recipients,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'unsubsidized_loans_originated_count') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'unsubsidized_loans_originated_count') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'unsubsidized_loans_originated_count') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS unsubsidized_loans_originated_count,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'unsubsidized_loans_originated_amount') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'unsubsidized_loans_originated_amount') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'unsubsidized_loans_originated_amount') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS BIGINT) AS unsubsidized_loans_originated_amount,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'unsubsidized_disbursements_count') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'unsubsidized_disbursements_count') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'unsubsidized_disbursements_count') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS unsubsidized_disbursements_count,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'unsubsidized_disbursements_amount') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'unsubsidized_disbursements_amount') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'unsubsidized_disbursements_amount') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS BIGINT) AS unsubsidized_disbursements_amount,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'parent_plus_recipients') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'parent_plus_recipients') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'parent_plus_recipients') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS parent_plus_recipients,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'parent_plus_loans_originated_count') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'parent_plus_loans_originated_count') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'parent_plus_loans_originated_count') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS parent_plus_loans_originated_count,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'parent_plus_loans_originated_amount') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'parent_plus_loans_originated_amount') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'parent_plus_loans_originated_amount') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS BIGINT) AS parent_plus_loans_originated_amount,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'parent_plus_disbursements_count') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'parent_plus_disbursements_count') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'parent_plus_disbursements_count') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS parent_plus_disbursements_count,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'parent_plus_disbursements_amount') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'parent_plus_disbursements_amount') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'parent_plus_disbursements_amount') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS BIGINT) AS parent_plus_disbursements_amount,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'grad_plus_recipients') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'grad_plus_recipients') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'grad_plus_recipients') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS grad_plus_recipients,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'grad_plus_loans_originated_count') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'grad_plus_loans_originated_count') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'grad_plus_loans_originated_count') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS grad_plus_loans_originated_count,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'grad_plus_loans_originated_amount') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'grad_plus_loans_originated_amount') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'grad_plus_loans_originated_amount') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS BIGINT) AS grad_plus_loans_originated_amount,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'grad_plus_disbursements_count') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'grad_plus_disbursements_count') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'grad_plus_disbursements_count') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS grad_plus_disbursements_count,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'grad_plus_disbursements_amount') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'grad_plus_disbursements_amount') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'grad_plus_disbursements_amount') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS BIGINT) AS grad_plus_disbursements_amount,
    TRY_CAST(nullif(regexp_extract((rec ->> 'processed_timestamp'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?', 0), '') AS TIMESTAMP) AS processed_timestamp,
    TRY_CAST(CASE WHEN TRY_CAST((rec ->> 'source_files_count') AS DECIMAL(38,6)) = floor(TRY_CAST((rec ->> 'source_files_count') AS DECIMAL(38,6))) THEN CAST(TRY_CAST((rec ->> 'source_files_count') AS DECIMAL(38,6)) AS DECIMAL(38,0)) END AS INTEGER) AS source_files_count
  FROM recs
)
SELECT * FROM parsed
