"""Jobs whose result SQL cannot state: estimates, samples and cosmetic edits."""

from __future__ import annotations

import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync import align, compare_keyed
from tablesync.functions.text import cosmetic_equal
from tablesync.jobs import ledger, roster
from tablesync.jobs.tables import load
from tablesync.operators.cosmetic import cosmetic_updates


def test_change_estimates_are_within_tolerance(spark, sf001):
    est = roster.roster_approx_change_counts(spark, sf001).collect()[0]
    exact = {r["op"]: r["count"] for r in roster.roster_classified_changes(spark, sf001).groupBy("op").count().collect()}
    for op, col in (("insert", "inserts_est"), ("update", "updates_est"), ("delete", "deletes_est")):
        n = exact.get(op, 0)
        assert est[col] >= 0
        assert abs(est[col] - n) <= (20 if n < 400 else 0.05 * n)


def test_distinct_payload_estimate_within_two_percent(spark, sf001):
    est = ledger.ledger_approx_distinct_payloads(spark, sf001).collect()[0]["distinct_est"]
    exact = ledger.ledger_distinct_rows(spark, sf001).count()
    assert abs(est - exact) <= 0.02 * exact


def test_persons_per_org_estimates(spark, sf001):
    est = {r.org_code: r.persons_est for r in roster.roster_approx_persons_by_org(spark, sf001).collect()}
    src = load(spark, sf001, "roster_src").where(F.col("org_code").isNotNull() & F.col("person_no").isNotNull())
    exact = {r.org_code: r.n for r in src.groupBy("org_code").agg(F.countDistinct("person_no").alias("n")).collect()}
    assert set(est) == set(exact)
    for org, n in exact.items():
        assert abs(est[org] - n) <= (3 if n < 60 else 0.05 * n)


def test_review_sample_is_a_subset_of_the_change_set(spark, sf001):
    changes = roster.roster_change_set(spark, sf001)
    sample = roster.roster_change_review_sample(spark, sf001)
    keys = ["org_code", "person_no"]
    got = sample.select(*keys, "op").collect()
    assert len(got) == len(set(got))
    assert sample.subtract(changes).count() == 0
    n = changes.count()
    assert abs(len(got) - 0.01 * n) <= 3 * (0.0099 * n) ** 0.5


def test_cosmetic_equality_folds_case_space_and_unicode_form(spark):
    # Made-up names for the test; the second spelling of each is decomposed (NFD).
    pairs = [("José", unicodedata.normalize("NFD", "José"), True), ("Sales", " sales ", True),
             ("Sales", "Marketing", False), ("x", None, False), ("ÅSA", unicodedata.normalize("NFD", "åsa"), True)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select(cosmetic_equal(F.col("a"), F.col("b"))).collect()]
    assert got == [want for _, _, want in pairs]


def test_cosmetic_changes_need_every_difference_to_be_cosmetic(spark):
    # Made-up staff rows for the test.
    schema = T.StructType([T.StructField("org_code", T.StringType()), T.StructField("person_no", T.LongType()),
                           T.StructField("first_name", T.StringType()), T.StructField("department", T.StringType()),
                           T.StructField("salary", T.DecimalType(12, 2))])
    nfd = unicodedata.normalize("NFD", "Renée")
    ten, eleven = Decimal("10.00"), Decimal("11.00")
    src = spark.createDataFrame([("A", 1, nfd, "Sales", ten), ("A", 2, "Bo", "sales ", ten),
                                 ("A", 3, "Cy", "Sales", eleven), ("A", 4, "Di", "Sales", ten),
                                 ("A", 5, "Ed", "Ops", ten)], schema)
    dst = spark.createDataFrame([("A", 1, "Renée", "Sales", ten), ("A", 2, "Bo", "Sales", ten),
                                 ("A", 3, "cy", "Sales", ten), ("A", 4, "Di", "Sales", ten),
                                 ("A", 5, "Ed", "Sales", ten)], schema)
    a = align(src, dst, ["org_code", "person_no"])
    got = {r.person_no: r.changed_columns for r in cosmetic_updates(compare_keyed(src, dst, a), a).collect()}
    assert got == {1: ["first_name"], 2: ["department"]}
