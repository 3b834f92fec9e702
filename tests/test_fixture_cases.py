"""Edge cases of the cell rules and the state metrics, on rows made up for the test."""

from decimal import Decimal

from pyspark.sql import functions as F

from loanflow.functions.cells import normalize_text, pad_id, parse_number
from loanflow.plans.lake.totals import rank_state_totals, state_metrics


def test_money_and_id_examples(spark):
    cases = [("$1,234.50", "1234.5"), ("-$20", "-20"), ("-", "0"), ("", "0"), (None, "0"), ("1.2.3", "0"),
             ("10-20", "0"), ("(500)", "500"), ("<10", "10"), ("1e5", "15"), ("1.0E7", "1.07")]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_number(F.col("v"))).collect()]
    assert got == [Decimal(e) for _, e in cases]
    ids = [("100200", "00100200"), ("123456789", "123456789"), ("-12", "-0000012"), (None, None),
           ("100200.0", "00100200"), ("ABC1", "ABC1")]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(ids)], "i int, v string")
    assert [r[0] for r in df.orderBy("i").select(pad_id(F.col("v"))).collect()] == [e for _, e in ids]
    texts = [("  Public ", "PUBLIC"), ("\tal\n", "AL"), (None, None)]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(texts)], "i int, v string")
    assert [r[0] for r in df.orderBy("i").select(normalize_text(F.col("v"))).collect()] == [e for _, e in texts]


def test_state_metric_edge_cases(spark):
    rows = [("AL", 100, 50, 10), ("AL", 200, None, 5), ("al", 2, 2, 2), (" ", 1, 1, 1), ("MA", 900, 900, None),
            ("", 7, 7, 7), (None, 7, 7, 7)]
    lake = spark.createDataFrame(rows, "state_code string, subsidized_loans_originated_amount long, "
                                       "unsubsidized_loans_originated_amount long, parent_plus_loans_originated_amount long")
    got = [(r.state_code, r.total, r.rank) for r in rank_state_totals(state_metrics(lake)).orderBy("rank").collect()]
    assert got == [("AL", 365, 1), ("al", 6, 2), (" ", 3, 3), ("MA", None, 4)]
