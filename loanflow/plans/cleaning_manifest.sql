-- The cleaning run's manifest: the 27 record columns in order with their types.
SELECT CAST(position AS INTEGER) AS position, name, type FROM (VALUES
  (0, 'ope_id', 'string'),
  (1, 'school_name', 'string'),
  (2, 'state_code', 'string'),
  (3, 'zip_code', 'string'),
  (4, 'school_type', 'string'),
  (5, 'subsidized_recipients', 'int'),
  (6, 'subsidized_loans_originated_count', 'int'),
  (7, 'subsidized_loans_originated_amount', 'bigint'),
  (8, 'subsidized_disbursements_count', 'int'),
  (9, 'subsidized_disbursements_amount', 'bigint'),
  (10, 'unsubsidized_recipients', 'int'),
  (11, 'unsubsidized_loans_originated_count', 'int'),
  (12, 'unsubsidized_loans_originated_amount', 'bigint'),
  (13, 'unsubsidized_disbursements_count', 'int'),
  (14, 'unsubsidized_disbursements_amount', 'bigint'),
  (15, 'parent_plus_recipients', 'int'),
  (16, 'parent_plus_loans_originated_count', 'int'),
  (17, 'parent_plus_loans_originated_amount', 'bigint'),
  (18, 'parent_plus_disbursements_count', 'int'),
  (19, 'parent_plus_disbursements_amount', 'bigint'),
  (20, 'grad_plus_recipients', 'int'),
  (21, 'grad_plus_loans_originated_count', 'int'),
  (22, 'grad_plus_loans_originated_amount', 'bigint'),
  (23, 'grad_plus_disbursements_count', 'int'),
  (24, 'grad_plus_disbursements_amount', 'bigint'),
  (25, 'processed_timestamp', 'timestamp_ntz'),
  (26, 'source_files_count', 'int')
) AS m(position, name, type)
