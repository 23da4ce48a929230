"""Scoring and explaining texts with a supplied model, on rows made up for the tests."""

from __future__ import annotations

import math

import pytest

from modelwatch.operators import text_model as TM


@pytest.fixture(scope="module")
def model(spark):
    table = spark.createDataFrame([("heart", 3.0, None), ("eye", 0.0, 4.0)], "term string, w_A double, w_B double")
    return TM.load_text_model(table, ["A", "B"])


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([("1", "Heart, heart-EYE!"), ("2", ""), ("3", None), ("4", "hearty eyes"), ("5", "an eye")],
                                 "inference_id string, transcription string")


def test_probabilities_follow_from_counts(texts, model):
    got = {r.inference_id: r for r in TM.score_texts(texts, model).collect()}
    a, b = math.exp(6 / math.sqrt(5)), math.exp(4 / math.sqrt(5))
    assert set(got) == {"1", "2", "4", "5"}
    assert got["1"].p_A == pytest.approx(a / (a + b)) and got["1"].top_class == "A"
    assert got["2"].p_A == got["4"].p_B == 0.5 and got["2"].top_class == "A"
    assert got["5"].top_class == "B"


def test_explanations_name_the_words_behind_the_top_class(texts, model):
    got = {(r.inference_id, r.explainer_attribute): r for r in TM.explain_texts(texts, model).collect()}
    assert set(got) == {("1", "heart"), ("1", "eye"), ("5", "eye")}
    assert got["1", "heart"].explainer_score > 0 > got["1", "eye"].explainer_score
    assert got["5", "eye"].explainer_predicted_attribute == "p_B"


def test_explanations_are_close_to_the_fit_of_all_variants(texts, model):
    import numpy as np
    got = {r.explainer_attribute: r.explainer_score for r in TM.explain_texts(texts.where("inference_id = '1'"), model).collect()}
    shown = np.array([[1, 1], [1, 0], [0, 1], [0, 0]])  # heart twice, eye once
    a, b = 6 * shown[:, 0], 4 * shown[:, 1]
    norm = np.maximum(np.sqrt(4 * shown[:, 0] + shown[:, 1]), 1)
    p = 1 / (1 + np.exp((b - a) / norm))
    root = np.exp(-4 * (1 - np.sqrt(shown.mean(axis=1))) ** 2)  # of a variant's weight
    fit = np.linalg.lstsq(np.column_stack([np.ones(4), shown]) * root[:, None], p * root, rcond=None)[0]
    assert got["heart"] == pytest.approx(fit[1], abs=0.01) and got["eye"] == pytest.approx(fit[2], abs=0.01)


def test_long_work_is_dealt_to_every_core(spark, tmp_path):
    from modelwatch.sources.tables import in_all_tasks
    spark.range(1000).coalesce(1).write.parquet(f"{tmp_path}/rows")
    rows = in_all_tasks(spark.read.parquet(f"{tmp_path}/rows"))
    assert rows.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism and rows.distinct().count() == 1000


def test_a_rerun_logs_nothing_twice(texts, model, tmp_path):
    path = str(tmp_path / "log")
    scored = TM.score_texts(texts, model)
    assert TM.log_scores(scored.where("inference_id < '3'"), path).count() == 2
    assert TM.log_scores(scored, path).count() == 4
    assert TM.log_scores(scored, path).count() == 4
