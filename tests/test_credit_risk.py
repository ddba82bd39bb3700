"""The credit-risk report rules on a feed built here: bands at their bounds, duplicates, a score
above 1, NULL keys and a person with two attribute versions."""

import pytest

from cauce.plans import credit_risk
from cauce.sources.schemas import RISK_SCORES, TXN_FEED


def record(person, age, salary, amount, company="7", name="Andina Retail", day="2024-01-01"):
    return ((company, name), (person, f"P{person}", age, salary), (amount, day))


def test_report_bands_bounds_and_duplicates(spark):
    # Made-up feed records for the test.
    rows = [
        record("a", 30, 1000.0, 501.0), record("a", 30, 1000.0, 501.0),      # repeated record: one row
        record("b", 39, 5000.0, 600.0), record("c", 40, 2500.0, 700.0),       # band edges
        record("d", 49, 7000.0, 800.0), record("e", 50, 3500.0, 900.0),
        record("f", 60, 10000.0, 1000.0), record("g", 61, 5000.0, 1000.0),    # age 61 fails validation
        record("h", 35, 999.99, 900.0), record("i", 35, 2000.0, 500.0),       # below salary band; amount not > 500
        record("j", 45, 3000.0, 900.0, company="9", name="andina retail"),    # only another spelling: excluded
        record("k", 45, 3000.0, 900.0), record("k", 45, 6000.0, 950.0),       # two versions of one person
        record(None, 45, 3000.0, 900.0), record("m", 45, 3000.0, 900.0, company=None),
    ]
    feed = spark.createDataFrame(rows, TXN_FEED)
    scores = [(p, 0.5, 0.5, 0.5) for p in "abcdefghijm"] + [("k", 1.0, 1.0, 1.0), ("k", 1.0, 1.0, 1.0),
                                                             ("z", 2.0, 0.0, 0.0), (None, 0.1, 0.1, 0.1)]
    risk = spark.createDataFrame(scores, RISK_SCORES)
    out = credit_risk.report_rows(feed, risk).collect()
    got = sorted((r["report"], r["id_persona"], r["monto"], r["salario"]) for r in out)
    assert got == [
        (1, "a", 501.0, 1000.0), (1, "b", 600.0, 5000.0),
        (2, "c", 700.0, 2500.0), (2, "d", 800.0, 7000.0),
        (2, "k", 900.0, 3000.0), (2, "k", 900.0, 6000.0), (2, "k", 950.0, 3000.0), (2, "k", 950.0, 6000.0),
        (3, "e", 900.0, 3500.0), (3, "f", 1000.0, 10000.0),
    ]
    k = [r for r in out if r["id_persona"] == "k"][0]
    assert k["riesgo_ponderado"] == pytest.approx(8.0 / 7)  # weights sum to 8 over a divisor of 7
    assert list(out[0].asDict()) == credit_risk.REPORT_COLUMNS
