"""loanflow: student-loan volume reports as Spark DataFrame and Structured
Streaming jobs.

Workbooks of loan volumes per school are cleaned into records, published as
JSON messages, streamed into a versioned Parquet lake and summed by state.
"""

__version__ = "0.1.0"
