"""Tests for file listing, folder naming, file writes and the shared staging directory."""

from pathlib import Path

import pytest

from tests.warehouse import assert_rows, profile_paths
from treemill import raw_files, storage
from treemill.commits import CommitLog
from treemill.file_clients import connect, resolve_mounts
from treemill.queries.incremental import stream_evolving_schema
from treemill.queries.loads import ingest_patients
from treemill.session import run_concurrently, scoped_settings
from treemill.sources import files
from treemill.sources.files import list_files
from treemill.staging import CHECKPOINT_SETTING, scratch_folder, get_staging_root


@pytest.mark.parametrize("folders, page", [(3, 1000), (40, 1000), (9, 5)])
def test_list_files_finds_non_hidden_matches_recursively(
    spark, tmp_path, monkeypatch, folders, page
):
    monkeypatch.setattr(files, "_ENTRIES_PER_PAGE", page)
    expected = {"top.xml": 0} | {f"day {n}/deep/a%b.xml": n for n in range(folders)}
    for name, size in {
        **expected,
        "a.txt": 1,
        "_tmp/a.xml": 1,
        "day 0/.b.xml": 1,
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    listing = list_files(spark, f"file://{tmp_path}/")
    assert_rows(
        listing.rows,
        [(name, f"file:{tmp_path}/{name}", expected[name]) for name in expected],
    )
    totals = listing.count, listing.total_bytes, listing.largest_bytes
    assert totals == (folders + 1, sum(range(folders)), folders - 1)
    assert_rows(
        listing.skipped.select("source_file"), zip(["a.txt", "_tmp", "day 0/.b.xml"])
    )
    assert bool(listing.rows.inputFiles()) == (folders > 3)


def test_file_clients_use_session_hadoop_settings():
    # Dummy credentials and endpoint.
    settings = {
        "fs.viewfs.mounttable.lake.link./a": "hdfs://names/other",
        "fs.viewfs.mounttable.lake.link./a/b": "s3a://feeds/landing/",
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.feeds.access.key": "special",
        "fs.s3a.secret.key": "secret",
        "fs.s3a.endpoint": "store.invalid",
        "fs.s3a.endpoint.region": "nowhere-1",
    }
    assert resolve_mounts("viewfs://lake/a/bc", settings) == (
        "hdfs",
        "names",
        "/other/bc",
    )
    scheme, bucket, path = resolve_mounts("viewfs://lake/a/b/c.xml", settings)
    client, prefix = connect(scheme, bucket, settings)
    options = client.__reduce__()[1][0]
    assert prefix + path == "feeds/landing/c.xml"
    assert (options["access_key"], options["endpoint_override"]) == (
        "special",
        "store.invalid",
    )


def test_missing_or_unreachable_input_raises_error_with_path(spark, tmp_path):
    for path in (
        f"{tmp_path}/missing",
        "viewfs://cluster/data/missing",
        "nowhere://host/a",
    ):
        with pytest.raises(FileNotFoundError, match=path):
            list_files(spark, path)


def test_encoded_folder_names_are_unique_and_safe():
    names = [
        "",
        ".",
        "..",
        "../up",
        "a/b",
        "a~2fb",
        "_hidden",
        "a*",
        "é",
        "x" * 300,
        "x" * 301,
    ]
    folders = [storage.encode_folder_name(name) for name in names]
    assert len(set(folders)) == len(names)
    assert all(
        "/" not in name and name[0] not in "._" and len(name) < 256 for name in folders
    )


def test_failed_write_preserves_existing_file(spark, tmp_path):
    path = str(tmp_path / "a.txt")
    storage.write_text(path, "earlier")
    with pytest.raises(RuntimeError), raw_files.create_file(
        storage.qualify_path(path)
    ) as stream:
        stream.write(b"half")
        raise RuntimeError
    assert (storage.read_text(path), len(list(tmp_path.iterdir()))) == ("earlier", 1)


def test_commit_log_returns_latest_commit(spark, tmp_path):
    commits = CommitLog(str(tmp_path / "odd [name]"))
    assert (commits.count(), commits.latest()) == (0, {})
    for row_count in range(11):
        commits.commit(rows=row_count)
    assert (commits.count(), commits.latest()) == (11, {"rows": 10})


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_text_atomic(f"{tmp_path}/a", "first")
    with pytest.raises(FileExistsError):
        storage.write_text_atomic(f"{tmp_path}/a", "second")


def test_written_file_is_readable_after_manual_edit(spark, tmp_path):
    storage.write_text(f"{tmp_path}/mapping.json", "drafted")
    (tmp_path / "mapping.json").write_bytes("édited".encode())
    assert storage.read_text(f"{tmp_path}/mapping.json") == "édited"


def test_tables_work_on_hadoop_only_file_system(spark, warehouse):
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_settings(spark, {CHECKPOINT_SETTING: "viewfs://cluster/data"}):
            patients_df = ingest_patients(spark, warehouse.path)
            paths_df = stream_evolving_schema(spark, warehouse.path)
    assert all(
        file.startswith("viewfs:")
        for file in patients_df.inputFiles() + paths_df.inputFiles()
    )
    assert patients_df.count() == len(warehouse.records("patient"))
    assert paths_df.count() == len(profile_paths(warehouse.sound("catalog")))


def test_scratch_folder_is_under_staging_root_and_cleaned_up(spark):
    with scratch_folder(spark) as scratch:
        assert scratch.startswith(get_staging_root(spark))
        storage.write_text(f"{scratch}/a", "a")
    assert not Path(scratch.removeprefix("file:")).exists()


def test_scoped_settings_are_restored_after_error(spark):
    with pytest.raises(RuntimeError), scoped_settings(
        spark, {"spark.sql.caseSensitive": "true"}
    ):
        raise RuntimeError
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {1: lambda: 1 / 0, 2: lambda: finished.append(spark.range(3).count())},
        )
    assert finished == [3]
