-- What merging the records ingested from 2025 on does to each school's latest record of before.
WITH s AS (SELECT CASE WHEN regexp_full_match(ope_id, '[0-9]+') AND length(ope_id) < 8 THEN lpad(ope_id, 8, '0') ELSE ope_id END AS school, * FROM loan_records WHERE ope_id IS NOT NULL),
new AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY school ORDER BY processed_timestamp DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, CAST(ope_id AS VARCHAR) DESC NULLS LAST, CAST(school_name AS VARCHAR) DESC NULLS LAST, CAST(state_code AS VARCHAR) DESC NULLS LAST, CAST(zip_code AS VARCHAR) DESC NULLS LAST, CAST(school_type AS VARCHAR) DESC NULLS LAST, CAST(subsidized_recipients AS VARCHAR) DESC NULLS LAST, CAST(subsidized_loans_originated_count AS VARCHAR) DESC NULLS LAST, CAST(subsidized_loans_originated_amount AS VARCHAR) DESC NULLS LAST, CAST(subsidized_disbursements_count AS VARCHAR) DESC NULLS LAST, CAST(subsidized_disbursements_amount AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_recipients AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_loans_originated_count AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_loans_originated_amount AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_disbursements_count AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_disbursements_amount AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_recipients AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_loans_originated_count AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_loans_originated_amount AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_disbursements_count AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_disbursements_amount AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_recipients AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_loans_originated_count AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_loans_originated_amount AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_disbursements_count AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_disbursements_amount AS VARCHAR) DESC NULLS LAST, CAST(processed_timestamp AS VARCHAR) DESC NULLS LAST, CAST(source_files_count AS VARCHAR) DESC NULLS LAST) = 1),
old AS (SELECT * FROM s WHERE ingestion_timestamp < TIMESTAMP '2025-01-01'
        QUALIFY row_number() OVER (PARTITION BY school ORDER BY processed_timestamp DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, CAST(ope_id AS VARCHAR) DESC NULLS LAST, CAST(school_name AS VARCHAR) DESC NULLS LAST, CAST(state_code AS VARCHAR) DESC NULLS LAST, CAST(zip_code AS VARCHAR) DESC NULLS LAST, CAST(school_type AS VARCHAR) DESC NULLS LAST, CAST(subsidized_recipients AS VARCHAR) DESC NULLS LAST, CAST(subsidized_loans_originated_count AS VARCHAR) DESC NULLS LAST, CAST(subsidized_loans_originated_amount AS VARCHAR) DESC NULLS LAST, CAST(subsidized_disbursements_count AS VARCHAR) DESC NULLS LAST, CAST(subsidized_disbursements_amount AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_recipients AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_loans_originated_count AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_loans_originated_amount AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_disbursements_count AS VARCHAR) DESC NULLS LAST, CAST(unsubsidized_disbursements_amount AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_recipients AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_loans_originated_count AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_loans_originated_amount AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_disbursements_count AS VARCHAR) DESC NULLS LAST, CAST(parent_plus_disbursements_amount AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_recipients AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_loans_originated_count AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_loans_originated_amount AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_disbursements_count AS VARCHAR) DESC NULLS LAST, CAST(grad_plus_disbursements_amount AS VARCHAR) DESC NULLS LAST, CAST(processed_timestamp AS VARCHAR) DESC NULLS LAST, CAST(source_files_count AS VARCHAR) DESC NULLS LAST) = 1),
compared AS (
  SELECT new.school, old.school IS NULL AS added, CASE WHEN added THEN CAST([] AS VARCHAR[]) ELSE list_filter([
    CASE WHEN new.school_name IS DISTINCT FROM old.school_name THEN 'school_name' END,
    CASE WHEN new.state_code IS DISTINCT FROM old.state_code THEN 'state_code' END,
    CASE WHEN new.zip_code IS DISTINCT FROM old.zip_code THEN 'zip_code' END,
    CASE WHEN new.school_type IS DISTINCT FROM old.school_type THEN 'school_type' END,
    CASE WHEN new.subsidized_recipients IS DISTINCT FROM old.subsidized_recipients THEN 'subsidized_recipients' END,
    CASE WHEN new.subsidized_loans_originated_count IS DISTINCT FROM old.subsidized_loans_originated_count THEN 'subsidized_loans_originated_count' END,
    CASE WHEN new.subsidized_loans_originated_amount IS DISTINCT FROM old.subsidized_loans_originated_amount THEN 'subsidized_loans_originated_amount' END,
    CASE WHEN new.subsidized_disbursements_count IS DISTINCT FROM old.subsidized_disbursements_count THEN 'subsidized_disbursements_count' END,
    CASE WHEN new.subsidized_disbursements_amount IS DISTINCT FROM old.subsidized_disbursements_amount THEN 'subsidized_disbursements_amount' END,
    CASE WHEN new.unsubsidized_recipients IS DISTINCT FROM old.unsubsidized_recipients THEN 'unsubsidized_recipients' END,
    CASE WHEN new.unsubsidized_loans_originated_count IS DISTINCT FROM old.unsubsidized_loans_originated_count THEN 'unsubsidized_loans_originated_count' END,
    CASE WHEN new.unsubsidized_loans_originated_amount IS DISTINCT FROM old.unsubsidized_loans_originated_amount THEN 'unsubsidized_loans_originated_amount' END,
    CASE WHEN new.unsubsidized_disbursements_count IS DISTINCT FROM old.unsubsidized_disbursements_count THEN 'unsubsidized_disbursements_count' END,
    CASE WHEN new.unsubsidized_disbursements_amount IS DISTINCT FROM old.unsubsidized_disbursements_amount THEN 'unsubsidized_disbursements_amount' END,
    CASE WHEN new.parent_plus_recipients IS DISTINCT FROM old.parent_plus_recipients THEN 'parent_plus_recipients' END,
    CASE WHEN new.parent_plus_loans_originated_count IS DISTINCT FROM old.parent_plus_loans_originated_count THEN 'parent_plus_loans_originated_count' END,
    CASE WHEN new.parent_plus_loans_originated_amount IS DISTINCT FROM old.parent_plus_loans_originated_amount THEN 'parent_plus_loans_originated_amount' END,
    CASE WHEN new.parent_plus_disbursements_count IS DISTINCT FROM old.parent_plus_disbursements_count THEN 'parent_plus_disbursements_count' END,
    CASE WHEN new.parent_plus_disbursements_amount IS DISTINCT FROM old.parent_plus_disbursements_amount THEN 'parent_plus_disbursements_amount' END,
    CASE WHEN new.grad_plus_recipients IS DISTINCT FROM old.grad_plus_recipients THEN 'grad_plus_recipients' END,
    CASE WHEN new.grad_plus_loans_originated_count IS DISTINCT FROM old.grad_plus_loans_originated_count THEN 'grad_plus_loans_originated_count' END,
    CASE WHEN new.grad_plus_loans_originated_amount IS DISTINCT FROM old.grad_plus_loans_originated_amount THEN 'grad_plus_loans_originated_amount' END,
    CASE WHEN new.grad_plus_disbursements_count IS DISTINCT FROM old.grad_plus_disbursements_count THEN 'grad_plus_disbursements_count' END,
    CASE WHEN new.grad_plus_disbursements_amount IS DISTINCT FROM old.grad_plus_disbursements_amount THEN 'grad_plus_disbursements_amount' END,
    CASE WHEN new.processed_timestamp IS DISTINCT FROM old.processed_timestamp THEN 'processed_timestamp' END,
    CASE WHEN new.source_files_count IS DISTINCT FROM old.source_files_count THEN 'source_files_count' END
  ], lambda f: f IS NOT NULL) END AS changed_fields
  FROM new LEFT JOIN old ON old.school = new.school
)
SELECT school AS ope_id, CASE WHEN added THEN 'inserted' WHEN len(changed_fields) > 0 THEN 'updated' ELSE 'unchanged' END AS action,
       changed_fields
FROM compared
