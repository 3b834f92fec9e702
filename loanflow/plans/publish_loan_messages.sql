-- Messages of 100 records over the non-empty lake rows: number, size and row range.
WITH n AS (
  SELECT count(*) AS n FROM loan_records
  WHERE NOT (ope_id IS NULL AND school_name IS NULL AND state_code IS NULL AND zip_code IS NULL AND school_type IS NULL AND subsidized_recipients IS NULL AND subsidized_loans_originated_count IS NULL AND subsidized_loans_originated_amount IS NULL AND subsidized_disbursements_count IS NULL AND subsidized_disbursements_amount IS NULL AND unsubsidized_recipients IS NULL AND unsubsidized_loans_originated_count IS NULL AND unsubsidized_loans_originated_amount IS NULL AND unsubsidized_disbursements_count IS NULL AND unsubsidized_disbursements_amount IS NULL AND parent_plus_recipients IS NULL AND parent_plus_loans_originated_count IS NULL AND parent_plus_loans_originated_amount IS NULL AND parent_plus_disbursements_count IS NULL AND parent_plus_disbursements_amount IS NULL AND grad_plus_recipients IS NULL AND grad_plus_loans_originated_count IS NULL AND grad_plus_loans_originated_amount IS NULL AND grad_plus_disbursements_count IS NULL AND grad_plus_disbursements_amount IS NULL AND processed_timestamp IS NULL AND source_files_count IS NULL)
)
SELECT k AS message_no, CAST(least(100, n - 100 * k) AS INTEGER) AS record_count, 100 * k AS first_row,
       100 * k + least(100, n - 100 * k) - 1 AS last_row
FROM n, range(CAST(ceil(n / 100.0) AS BIGINT)) t(k)
