"""Promotion of trained runs, publishing of result files, and the champion against the newest run."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F
from patronage.operators import publishing, registry
from patronage.plans import common, models, serving
from patronage.session import remembered, side_by_side

DAY = dt.datetime(2012, 7, 1)


@pytest.fixture
def lasting(spark, tmp_path):
    """Session settings with folders that outlast a run."""
    spark.conf.set(models.MODEL_REGISTRY, str(tmp_path / "models"))
    spark.conf.set(serving.SERVING_FOLDER, str(tmp_path / "serving"))
    yield tmp_path
    spark.conf.unset(models.MODEL_REGISTRY)
    spark.conf.unset(serving.SERVING_FOLDER)


def test_training_run_has_switches(spark, tiny_dir):
    plain = models.clv_training_run(spark, tiny_dir, holdout=False, boosted=False).first()
    assert plain.model_version is None and plain.clv_rmse is None and plain.recommendation is None and plain.customers > 0
    assert plain.holdout_lines == 0 and plain.calibration_lines == common.clean_lines(spark, tiny_dir).count()


def test_files_are_published_together_or_not_at_all(spark, tmp_path):
    folder = str(tmp_path / "out")
    first = {"a": spark.createDataFrame([("1", 'says "no",\nthen leaves', ["x", "y"])], "id string, note string, list array<string>"), "b": spark.range(3)}
    assert publishing.current_folder(spark, folder) is None
    written = publishing.publish(spark, folder, first, lambda files: None)
    assert written["a"].collect() == [("1", 'says "no",\nthen leaves', '["x","y"]')] and written["b"].count() == 3
    current = publishing.current_folder(spark, folder)

    def refuse(files):
        raise serving.UnfitFilesError

    broken = {"a": spark.range(1), "b": spark.range(1).select(F.raise_error(F.lit("no such file")).cast("long").alias("id"))}
    for files, check in ((first, refuse), (broken, lambda files: None)):
        with pytest.raises(Exception):
            publishing.publish(spark, folder, files, check)
        assert publishing.current_folder(spark, folder) == current
        assert publishing.read_text(spark, f"{current}/b", ["id"]).count() == 3
    publishing.publish(spark, folder, {"b": spark.range(5)}, lambda files: None)
    assert publishing.read_text(spark, f"{publishing.current_folder(spark, folder)}/b", ["id"]).count() == 5


def test_customer_files_must_agree(spark):
    def files(predictions, recommendations, segments):
        tables = zip(serving.CUSTOMER_FILES, (predictions, recommendations, segments))
        return {name: spark.createDataFrame([(i,) for i in ids], "customer_id string") for name, ids in tables}

    serving.check_customers(files(["1"], ["1", "2"], ["2", "1"]))
    for wrong in ((["3"], ["1"], ["1"]), (["1"], ["1", "2"], ["1"]), (["1"], ["1"], ["1", "2"]), (["1", "1"], ["1"], ["1"]), (["1"], ["1", None], ["1", None]), ([], ["1.0"], ["1.0"])):
        with pytest.raises(serving.UnfitFilesError):
            serving.check_customers(files(*wrong))


def _meeting(monkeypatch, *steps):
    """Each of the steps waits until the others have begun as well."""
    all_begun = threading.Barrier(len(steps))

    def waiting(step):
        def run(*args, **kwargs):
            all_begun.wait(60)
            return step(*args, **kwargs)
        return run

    for module, name in steps:
        monkeypatch.setattr(module, name, waiting(getattr(module, name)))


def test_training_run_fits_segments_and_forecasts_side_by_side(spark, tiny_dir, monkeypatch):
    _meeting(monkeypatch, (models.seg, "kmeans_segments"), (models.btyd, "fit_bgnbd"), (models.btyd, "fit_gamma_gamma"))
    row = models.clv_training_run(spark, tiny_dir, boosted=False).first()
    assert row.segments >= 2 and row.customers == spark.read.parquet(f"{row.output_dir}/clv_predictions").count() > 0


def test_steps_side_by_side_share_what_one_of_them_builds(spark, tiny_dir):
    built = []
    asked = side_by_side(lambda _: remembered(spark, "made up for the test", [tiny_dir], lambda: built.append(1) or threading.Event().wait(0.5) or len(built)), range(4))
    assert asked == [1, 1, 1, 1]
