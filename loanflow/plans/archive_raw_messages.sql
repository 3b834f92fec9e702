-- Every payload as UTF-8 text.
SELECT decode(value) AS json_value FROM loan_messages
