"""Anomaly scores of images: against the reference SQL where a baseline varies, and images that cannot be cut into cells."""

from __future__ import annotations

from conftest import assert_same_rows, run_duckdb
from modelwatch.operators.enrich import cell_means
from modelwatch.plans import imagery


def test_scores_match_the_reference_sql(spark, medium):
    expected = run_duckdb(medium, imagery.IMAGE_ANOMALY_SCORES_SQL)
    assert expected.anomaly_score.between(0, 1, inclusive="neither").any()
    assert_same_rows(imagery.image_anomaly_scores(spark, medium), expected)


def test_cells_of_odd_images(spark):
    grey = [0, 2, 4, 6] + [8] * 4
    rows = [(2, 4, grey), (4, 2, [1] * 8), (2, 3, [1] * 6), (2, 4, grey[:7]), (2, 4, [None] + grey[1:]), (2, 4, None), (0, 0, [])]
    df = spark.createDataFrame(rows, "height int, width int, pixels array<smallint>").coalesce(1)
    got = [r.m for r in df.select(cell_means(2)("height", "width", "pixels").alias("m")).collect()]
    assert got == [[1.0, 5.0, 8.0, 8.0], [1.0] * 4] + [None] * 5


def _tasks(spark, group, run):
    """The result of ``run()`` and the number of tasks of its largest stage."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        result = run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(group) for s in status.getJobInfo(j).stageIds]
    return result, max([s.numTasks for s in stages if s], default=0)


def test_many_sidecar_folders_are_read_in_few_tasks(spark, tmp_path):
    from modelwatch.sources.images import read_sidecars
    for i in range(90):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "metadata.json").write_text('{"id": %d, "img_src": "", "earth_date": "2024-03-01", "sol": %d}' % (i, i))
    rows, tasks = _tasks(spark, "sidecars", lambda: read_sidecars(spark, str(tmp_path)).collect())
    assert sorted((r.image_id, r.martian_sol) for r in rows) == [(i, i) for i in range(90)]
    assert tasks <= 4 * spark.sparkContext.defaultParallelism


def test_many_annotation_files_are_read_once_in_few_tasks(spark, tmp_path):
    from modelwatch.sources.images import read_voc
    box = "<bndbox><xmin>1</xmin><ymin>2</ymin><xmax>3</xmax><ymax>4</ymax></bndbox>"
    for i in range(700):
        (tmp_path / f"{i}.xml").write_text(f"<annotation><filename>{i}</filename><object><name>a</name>{box}<part><name>b</name>{box}</part></object></annotation>")
    (tmp_path / "broken.xml").write_text("<annotation><filename>x</filename><object>")  # broken on purpose
    rows, tasks = _tasks(spark, "annotations", lambda: read_voc(spark, str(tmp_path)).collect())
    assert len(rows) == 1400 and {(r.kind, r.name, r.object_index, r.xmin, r.ymax) for r in rows} == {("object", "a", 0, 1, 4), ("part", "b", 0, 1, 4)}
    assert tasks <= 4 * spark.sparkContext.defaultParallelism


def test_masks_of_one_file_are_the_work_of_many_tasks(spark, medium):
    boxes = imagery.masks_to_boxes(spark, medium)
    assert len(boxes.inputFiles()) > 1  # one for each task that found a box
