"""Jobs on a few rows made up for the tests, with results worked out by hand or by a plain search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from modelwatch.operators import detection as D
from modelwatch.operators.masks import regions
from modelwatch.plans import capture, imagery, models, profiling, responses
from modelwatch.sources import capture as C
from modelwatch.sources.tables import read_table


def folder_with(path, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_mask_regions_equal_a_flood_fill():
    rng = np.random.default_rng(4)
    for _ in range(30):
        mask = rng.choice([0, 1, 255], size=(7, 9))
        seen, found = np.zeros(mask.shape, bool), []
        for start in np.argwhere(mask < 4):
            if seen[tuple(start)]:
                continue
            todo, cells = [tuple(start)], []
            seen[tuple(start)] = True
            while todo:
                r, c = todo.pop()
                cells.append((r, c))
                for i in range(max(r - 1, 0), min(r + 2, 7)):
                    for j in range(max(c - 1, 0), min(c + 2, 9)):
                        if not seen[i, j] and mask[i, j] == mask[r, c]:
                            seen[i, j] = True
                            todo.append((i, j))
            (top, left), (bottom, right) = np.min(cells, axis=0), np.max(cells, axis=0)
            found.append((mask[tuple(start)], left, top, right - left + 1, bottom - top + 1, len(cells)))
        assert sorted(regions(mask)) == sorted(found)


def test_detector_training_set_keeps_each_image_in_one_part(spark, tmp_path):
    half = [0] * 50 + [1] * 50
    masks = spark.createDataFrame([(k, 10, 10, half) for k in range(40)] + [(99, 10, 10, [255] * 100)],
                                  "image_id long, height int, width int, pixels array<smallint>")
    rows = imagery.detector_training_set(spark, folder_with(tmp_path / "all", terrain_masks=masks)).collect()
    assert len(rows) == 80 and {(r.class_id, r.x, r.y, r.w, r.h, r.cy) for r in rows} == {(0, 0, 0, 10, 5, 0.25), (1, 0, 5, 10, 5, 0.75)}
    parts = {r.image_id: r.part for r in rows}
    assert set(parts.values()) == {"train", "test"} and {(r.image_id, r.part) for r in rows} == set(parts.items())
    fewer = imagery.detector_training_set(spark, folder_with(tmp_path / "some", terrain_masks=masks.where("image_id % 3 = 0"))).collect()
    assert all(parts[r.image_id] == r.part for r in fewer)


def test_detected_objects_equal_a_plain_search(spark):
    rng = np.random.default_rng(8)
    grid = rng.normal(0, 1, size=(13, 13, 3, 25)).astype(np.float32)
    grid[..., 4] -= 1.0
    grid[..., 5] += 6  # mostly one class, so that boxes of a class overlap
    outputs = spark.createDataFrame([(5, 1, 640, 480, 0, 13, 13, grid.reshape(-1).tolist()), (6, 2, 640, 480, 0, 13, 13, None)],
                                    "output_id long, image_id long, image_width int, image_height int, scale_index int, grid_h int, grid_w int, grid_output array<float>")
    boxes = []
    for r, c, a in np.ndindex(13, 13, 3):
        v = grid[r, c, a].astype(float)
        sig = 1 / (1 + np.exp(-v))
        if sig[4] <= 0.5:
            continue
        cx, cy = (c + sig[0]) / 13, (r + sig[1]) / 13
        w, h = D.YOLO_ANCHORS[6 + a][0] * math.exp(v[2]) / 416, D.YOLO_ANCHORS[6 + a][1] * math.exp(v[3]) / 416
        p = np.exp(v[5:]) / np.exp(v[5:]).sum()
        x0, x1 = (int((cx + s * w / 2) * 640) for s in (-1, 1))
        y0, y1 = (int((cy + s * h / 2 - 0.125) / 0.75 * 480) for s in (-1, 1))  # 52 of 416 rows are padding at either end
        boxes.append((-sig[4] * p.max(), r, c, a, int(p.argmax()), x0, y0, x1, y1))
    kept = []
    for b in sorted(boxes):
        def iou(k):
            inter = max(0, min(b[7], k[7]) - max(b[5], k[5])) * max(0, min(b[8], k[8]) - max(b[6], k[6]))
            union = (b[7] - b[5]) * (b[8] - b[6]) + (k[7] - k[5]) * (k[8] - k[6]) - inter
            return inter / union if union else 0
        if not any(k[4] == b[4] and iou(k) >= 0.45 for k in kept):
            kept.append(b)
    got = {(r.grid_row, r.grid_col, r.anchor, r.class_id, r.x, r.y, r.w, r.h) for r in D.detect_objects(outputs).collect()}
    assert 0 < len(kept) < len(boxes)
    assert got == {(r, c, a, k, x0, y0, x1 - x0, y1 - y0) for _, r, c, a, k, x0, y0, x1, y1 in kept}


def test_boxes_in_image_pixels_and_of_augmented_images(spark):
    net = spark.createDataFrame([(1, 0, 0.0, 0.25, 0.5, 0.75)], "image_id int, box_index int, fx_min double, fy_min double, fx_max double, fy_max double")
    sizes = spark.createDataFrame([(1, 200, 100)], "image_id int, width int, height int")
    assert D.rescale_boxes(net, sizes).first()[2:] == (0, 0, 100, 100)
    boxes = spark.createDataFrame([(1, 0, 10.0, 10.0, 50.0, 20.0), (1, 1, 0.0, 0.0, 4.0, 4.0)], "image_id int, box_index int, x double, y double, w double, h double")
    params = spark.createDataFrame([(1, 200, 100, 400, 200, -10, 0, True)], "image_id int, width int, height int, new_w int, new_h int, dx int, dy int, flip boolean")
    # Doubled and moved left by 10: the second box vanishes at the edge, the first spans 10 to 110 and is mirrored.
    assert [tuple(r) for r in D.augment_boxes(boxes, params).collect()] == [(1, 0, 306, 20, 406, 60)]
    corners = spark.createDataFrame([(1, "label", 0, 3, None, 1.9, 2.0, 5.0, 9.5)], "image_id int, kind string, box_index int, class_id int, confidence double, xmin double, ymin double, xmax double, ymax double")
    assert D.corners_to_xywh(corners).first()[3:] == (3, 1.0, 1, 2, 3, 7)


@pytest.fixture(scope="module")
def calls(spark):
    line = ",".join("1" * 10)

    def call(file, kind, data, output):
        return (file, ((kind, None, data, None), (None, None, output, None)), ("e", None, "2024-03-01T00:00:00.000Z"), "0")

    schema = "capture_file string, " + C._RECORD
    return spark.createDataFrame([
        call("log/2024/03/09/17/a.jsonl", "text/csv", f"{line}\n{line}", "[[0.5, 0.5], [0.2, 0.8]]"),
        call("log/2024/03/09/17/b.jsonl", None, line, "[[0.5, 0.5]]"),
        call("log/2024/03/09/18/c.jsonl", "text/csv", line, "[[0.5]]"),
        call("log/other/d.jsonl", "text/csv", "1,2", "[[0.5, 0.5]]"),
        call("log/other/e.jsonl", "text/csv", line, "not JSON")], schema)


def test_hourly_traffic(spark, calls):
    got = {str(r.hour): tuple(r)[1:] for r in C.hourly_traffic(calls).collect()}
    assert got == {"2024-03-09 17:00:00": (2, 1, 2, pytest.approx(0.65)), "2024-03-09 18:00:00": (1, 1, 0, None), "None": (2, 2, 0, None)}
    assert C.hourly_traffic(calls, "2024-03-09 18:00:00", "2024-03-09 20:00:00").count() == 1


def test_rejected_calls_by_reason(spark, calls, tmp_path):
    got = dict(map(tuple, capture.capture_rejections(spark, folder_with(tmp_path, capture_events=calls)).collect()))
    assert got == {C.UNSUPPORTED_CONTENT_TYPE: 1, C.BAD_REQUEST_LINE: 1, C.UNPARSABLE_RESPONSE: 1}


def test_sampled_prompts_and_grader_messages(spark, small):
    counts = {r["split"]: r["count"] for r in read_table(spark, small, "llm_responses").groupBy("split").count().collect()}
    rows = responses.sample_rows(spark, small, 7).collect()
    assert {s: sum(r.split == s for r in rows) for s in counts} == {s: min(n, 7) for s, n in counts.items()}
    assert len({r.response_id for r in rows}) == len(rows) and sorted(rows) == sorted(responses.sample_rows(spark, small, 7).collect())
    outputs = {r.response_id: r.output_text for r in responses.extract_responses(spark, small).collect() if r.output_text is not None}
    asked = {r.response_id: r.user_input for r in read_table(spark, small, "llm_responses").collect()}
    got = {r.response_id: [tuple(m) for m in r.messages] for r in responses.build_prompts(spark, small).collect()}
    assert got == {k: [("system", "Rate the answer from 0 to 10 and explain briefly."), ("user", asked[k] + v)] for k, v in outputs.items()}


def test_baseline_profile_and_training_lines(spark, small):
    pdf = read_table(spark, small, "reference_rows").toPandas()
    got = {r.column_name: r for r in profiling.profile_schema(spark, small).collect()}
    assert set(got) == set(pdf.columns) - {"row_index", "version_seq"}
    for name, r in got.items():
        assert (r.min_value, r.max_value, r.n_null, r.n_distinct) == (pdf[name].min(), pdf[name].max(), pdf[name].isna().sum(), pdf[name].nunique())
    assert got["sex"].categorical and got["sex"].role == "input" and got["prediction_1"].role == "prediction"
    assert got["default_next_month"].role == "ground_truth" and got["limit_bal"].categories is None
    lines = profiling.export_training_csv(spark, small).collect()
    assert len(lines) == len(pdf) and all(len(r.line.split(",")) == 24 for r in lines)
    assert {r.row_index: int(r.line.split(",")[0]) for r in lines} == dict(zip(pdf.row_index, pdf.default_next_month))


def test_log_profile_is_close_to_the_exact_one(spark, small):
    pdf = read_table(spark, small, "inferences").toPandas()
    for r in profiling.approx_profile(spark, small).collect():
        values = pdf[r.column_name].dropna()
        assert (r.n_null, r.min_value, r.max_value) == (len(pdf) - len(values), values.min(), values.max())
        assert abs(r.approx_distinct - values.nunique()) <= 0.1 * values.nunique() + 1
        assert values.quantile(0.45) <= r.q50 <= values.quantile(0.55)


def test_what_if_changes_only_what_the_scenario_changes(spark, small):
    rows = models.what_if(spark, small).collect()
    ids = models.accepted(spark, small, ["inference_id"]).count()
    assert len(rows) == ids * len(models.SCENARIOS)
    assert all(math.isclose(r.delta, r.p_new - r.p_base, abs_tol=1e-12) for r in rows)
    # Whoever already pays on time is not changed by that scenario, and by nothing else in it.
    on_time = {r.inference_id for r in models.accepted(spark, small, ["inference_id", "pay_0"]).where("pay_0 = 0").collect()}
    assert on_time and all(abs(r.delta) < 1e-12 for r in rows if r.scenario == "paid_on_time" and r.inference_id in on_time)
    assert any(abs(r.delta) > 1e-6 for r in rows if r.scenario == "two_months_late")
