import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_rows
from tillhouse.operators.frames import literal_frame
from tillhouse.session import run_concurrently, session_settings
from tillhouse.sources import dataset as dataset_module
from tillhouse.sources import workspace
from tillhouse.sources.dataset import DELETED, Dataset


@pytest.fixture
def named(spark):
    return lambda *rows: literal_frame(spark, rows, "id bigint, name string")


def test_changes_are_invisible_until_commit_and_old_versions_are_retained(
    spark, target, named
):
    dataset = Dataset(spark, target)
    dataset.replace("categories", named((1, "a")))
    dataset.commit()
    dataset.replace("categories", named((2, "b")))
    dataset.append("categories", named((3, "c")))
    assert_rows(Dataset(spark, target)["categories"], [(1, "a")])
    dataset.commit()
    assert_rows(Dataset(spark, target)["categories"], [(2, "b"), (3, "c")])
    assert_rows(Dataset(spark, target, version=1)["categories"], [(1, "a")])
    assert len(dataset.unused_folders()) == 1 and not dataset.unused_folders(
        keep_versions=2
    )


def test_conflicting_commit_is_rejected(spark, target):
    first_writer = Dataset(spark, target)
    second_writer = Dataset(spark, target)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_id_high_water_mark_persists_after_rows_are_removed(spark, target, named):
    dataset = Dataset(spark, target)
    dataset.replace("categories", named((1, "a"), (7, "b")))
    dataset.replace("categories", named())
    dataset.commit()
    assert Dataset(spark, target).last_id("categories") == 7


def test_deleted_key_can_be_appended_again(spark, target, named):
    dataset = Dataset(spark, target)
    dataset.replace("categories", named((1, "a"), (2, "b")))
    dataset.delete("categories", named((1, ""), (2, "")).select("id"))
    dataset.append("categories", named((2, "c")))
    assert_rows(dataset["categories"], [(2, "c")])


@pytest.mark.parametrize("size", [4, 400])
def test_upserts_match_reference_dict_across_compactions(
    spark, target, named, monkeypatch, size
):
    monkeypatch.setattr(dataset_module, "MAX_FOLDERS", 2)
    rng = random.Random(size)
    dataset = Dataset(spark, target)
    expected = dict.fromkeys(range(size), "first")
    dataset.replace("things", named(*expected.items()))
    for step in range(7):
        keys = rng.sample([None, *range(6)], 3)
        rows = [(key, f"step {step}", rng.random() < 0.4) for key in keys]
        changes_df = literal_frame(
            spark, rows, f"id bigint, name string, {DELETED} boolean"
        )
        dataset.upsert("things", changes_df, ["id"])
        expected |= {key: None if deleted else name for key, name, deleted in rows}
        assert len(dataset.tables["things"].changes) <= 2
    assert_rows(
        dataset["things"], [(key, name) for key, name in expected.items() if name]
    )


def test_repeated_appends_are_compacted(spark, target, named, monkeypatch):
    monkeypatch.setattr(dataset_module, "MAX_FOLDERS", 4)
    dataset = Dataset(spark, target)
    for key in range(7):
        dataset.append("things", named((key, "a")))
    assert len(dataset.tables["things"].folders) <= 4
    assert_rows(dataset["things"], [(key, "a") for key in range(7)])


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_compaction_updates_every_sorted_copy(
    spark, target, named, event_log, broadcast
):
    rows = {key: str(key % 7) for key in range(2_000)}
    dataset = Dataset(spark, target)
    dataset.store_sorted("things", named(*rows.items()), ["name", "id"])
    dataset.upsert("things", named((1, "changed"), (-1, "new")), ["id"])
    dataset.delete("things", named((2, rows.pop(2))).select("id"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast}
    with event_log.recording(), session_settings(spark, settings):
        dataset.fold("things")
    assert not dataset.tables["things"].changes
    for column in ("name", "id"):
        assert_rows(
            dataset.sorted_by("things", column),
            (rows | {1: "changed", -1: "new"}).items(),
        )
    if broadcast != "-1":
        stages = event_log.per_task(
            "Shuffle Write Metrics", "Shuffle Records Written"
        ).values()
        assert sum(map(sum, stages)) < 100


def test_staged_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope(spark):
        (staged_df,) = run_concurrently(spark, lambda: workspace.stage(spark.range(3)))
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_temporary_folder_cleanup_preserves_parent_contents(spark, tmp_path):
    (tmp_path / "other.txt").write_text("not ours")
    with workspace.temporary_folder(spark, "work", str(tmp_path)) as folder:
        spark.range(1).write.parquet(folder)
    assert [path.name for path in tmp_path.iterdir()] == ["other.txt"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
