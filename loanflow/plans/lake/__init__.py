"""Analytics over the typed lake (``loan_records``)."""
