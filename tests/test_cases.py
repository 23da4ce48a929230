"""Hand-worked cases for the formulas and edge rules, on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from modelwatch.functions import text as TXT
from modelwatch.functions.binning import cut_bins
from modelwatch.functions.codes import sanitize_class_name
from modelwatch.operators import detection as D
from modelwatch.operators import drift as DR
from modelwatch.operators.metrics import roc_auc


def test_feedback_score(spark):
    # Grader texts made up for the test.
    rows = [("6 out of 10",), ("7/10",), ("2.5",), ("fine",), (None,)]
    got = spark.createDataFrame(rows, "f string").select(TXT.feedback_score("f").alias("s")).collect()
    assert [r.s for r in got] == [6, 10, 5, -1, -1]


def test_answer_correctness(spark):
    rows = [("Red, Blue", "blue and red"), ("ion", "motion"), ("1,000", "1,000"), ("", "x"), (None, "x")]
    got = spark.createDataFrame(rows, "a string, o string").select(TXT.answer_correct("a", "o").alias("c")).collect()
    assert [r.c for r in got] == [True, True, False, True, None]


def test_readability_counts_words_sentences_and_syllables(spark):
    got = spark.createDataFrame([("The cat sat. It ran!",), ("...",)], "t string") \
        .select(TXT.readability("t").alias("r")).collect()
    # 5 words, 2 sentences, 5 syllables.
    assert got[0].r == pytest.approx(206.835 - 1.015 * 5 / 2 - 84.6 * 5 / 5)
    assert got[1].r is None


def test_sanitize_and_cut_bins(spark):
    assert spark.range(1).select(sanitize_class_name(F.lit("a / b-c.")).alias("c")).first().c == "a__bc"
    got = spark.createDataFrame([(35,), (36,), (55,), (56,), (None,)], "age int") \
        .select(cut_bins("age", (35, 55)).alias("b")).collect()
    assert [r.b for r in got] == [0, 1, 1, 2, None]


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "prediction_1 double, label int")
    assert roc_auc(df, []).first().auc == pytest.approx(0.875)
    one_class = spark.createDataFrame([(0.1, 1), (0.4, 1)], "prediction_1 double, label int")
    assert roc_auc(one_class, []).first().auc is None


def test_auc_matches_pairwise_count_across_buckets(spark):
    pts = [((i * 37) % 101 / 100.0, (i * 7) % 3 == 0) for i in range(400)]
    df = spark.createDataFrame([(s, int(y)) for s, y in pts], "prediction_1 double, label int")
    pos = [s for s, y in pts if y]
    neg = [s for s, y in pts if not y]
    exact = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg) / (len(pos) * len(neg))
    assert roc_auc(df, [], n_buckets=8).first().auc == pytest.approx(exact)
    assert roc_auc(df, [], n_buckets=8, score_range=None).first().auc == pytest.approx(exact)


@pytest.mark.parametrize("metric,expected", [("psi", 0.274653), ("kl_divergence", 0.130812),
                                             ("js_divergence", 0.033822), ("hellinger", 0.184592)])
def test_divergences_of_two_bins(spark, metric, expected):
    base = spark.createDataFrame([("a", 0.0, 1), ("a", 1.0, 1)], "attribute string, bin_key double, count long")
    tgt = spark.createDataFrame([("a", 0.0, 3), ("a", 1.0, 1)], "attribute string, bin_key double, count long")
    assert DR.divergence(tgt, base, metric).first().value == pytest.approx(expected, abs=1e-6)


def test_drift_of_a_table_against_itself_is_zero(spark):
    df = spark.createDataFrame([(float(i % 13), i % 3) for i in range(200)], "x double, c int")
    for metric in ("psi", "kl_divergence", "js_divergence", "hellinger"):
        rows = DR.drift(df, df, ["x", "c"], ["c"], metric).collect()
        assert all(abs(r.value) < 1e-12 for r in rows)


def test_chi_square_p_value():
    # Upper tail of chi-square: df 2 at x = 2 ln 2 is 0.5; df 1 at 3.841459 is 0.05.
    assert DR.chi2_sf(2 * math.log(2), 2) == pytest.approx(0.5)
    assert DR.chi2_sf(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert DR.chi2_sf(40.0, 10) == pytest.approx(1.6944e-05, rel=1e-3)


def _boxes(spark, rows):
    return spark.createDataFrame(rows, "image_id long, kind string, box_index int, class_id int, confidence double, "
                                       "x double, y double, w double, h double")


def test_iou_and_touching_boxes(spark):
    a = _boxes(spark, [(1, "label", 0, 0, 1.0, 0.0, 0.0, 10.0, 10.0)])
    b = _boxes(spark, [(1, "detection", 0, 0, 0.9, 5.0, 0.0, 10.0, 10.0),
                       (1, "detection", 1, 0, 0.8, 10.0, 0.0, 10.0, 10.0)])
    pairs = D.overlap_pairs(a, b, cell=4.0).collect()
    assert len(pairs) == 1 and pairs[0].iou == pytest.approx(1 / 3)


def test_nested_identical_boxes_both_go(spark):
    rows = [(1, "label", 0, 0, 1.0, 0.0, 0.0, 10.0, 10.0), (1, "label", 1, 0, 1.0, 0.0, 0.0, 10.0, 10.0),
            (1, "label", 2, 1, 1.0, 0.0, 0.0, 10.0, 10.0), (1, "label", 3, 2, 1.0, 0.0, 0.0, 10.0, 10.0),
            (1, "label", 4, 2, 1.0, 2.0, 2.0, 3.0, 3.0)]
    kept = sorted(r.box_index for r in D.drop_nested(_boxes(spark, rows), cell=4.0).collect())
    assert kept == [2, 3]


def test_nms_keeps_first_and_third(spark):
    rows = [(1, "detection", i, 0, 0.9 - 0.1 * i, 3.0 * i, 0.0, 10.0, 10.0) for i in range(3)]
    kept = D.non_max_suppression(_boxes(spark, rows), 0.45).collect()
    assert sorted(r.box_index for r in kept) == [0, 2]
    again = D.non_max_suppression(_boxes(spark, [(1, "detection", r.box_index, 0, r.confidence, r.x, r.y, r.w, r.h)
                                                 for r in kept]), 0.45).collect()
    assert sorted(r.box_index for r in again) == [0, 2]


def test_average_precision_five_sixths(spark):
    labels = _boxes(spark, [(1, "label", 0, 0, 1.0, 0.0, 0.0, 10.0, 10.0),
                            (1, "label", 1, 0, 1.0, 100.0, 0.0, 10.0, 10.0)])
    dets = _boxes(spark, [(1, "detection", 0, 0, 0.9, 0.0, 0.0, 10.0, 10.0),
                          (1, "detection", 1, 0, 0.8, 50.0, 50.0, 10.0, 10.0),
                          (1, "detection", 2, 0, 0.7, 100.0, 0.0, 10.0, 10.0)])
    matches = D.match_detections(dets, labels)
    assert [r.tp for r in matches.orderBy("box_index").collect()] == [True, False, True]
    n_labels = labels.groupBy("class_id").agg(F.count(F.lit(1)).alias("n_labels"))
    ap = D.average_precision(D.precision_recall(matches, n_labels), n_labels, [0]).collect()
    by_class = {r.class_id: r.ap for r in ap}
    assert by_class[0] == pytest.approx(5 / 6)


def test_no_cross_product_in_overlap_plan(spark):
    a = _boxes(spark, [(1, "label", 0, 0, 1.0, 0.0, 0.0, 10.0, 10.0)])
    plan = D.overlap_pairs(a, a)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
