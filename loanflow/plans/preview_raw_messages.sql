-- Every message's partition, offset and payload text.
SELECT "partition", "offset", decode(value) AS json_value FROM loan_messages
