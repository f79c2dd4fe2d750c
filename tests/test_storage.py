"""Tests for table storage, CSV exports, publishing and run state."""

import csv
import io
import re
import sys
import time
from datetime import date
from types import SimpleNamespace

import pytest
from gridpanel.operators.changes import build_replacement_changes
from gridpanel.operators.rows import create_local_df
from gridpanel.sources import delivery
from gridpanel.sources.csv_export import get_latest_export, export_csv, read_csv
from gridpanel.sources.delivery import Destination
from gridpanel.sources.files import Journal, Location
from gridpanel.sources.run_state import resume_stages
from gridpanel.sources.scratch import materialize, shared_folder
from gridpanel.sources.tables import Table, partition_by_hash
from gridpanel.sources.task_files import TaskFileSystems
from tests.helpers import bag, local_path, read_visible_files


def test_failed_replace_preserves_existing_table(spark, folder):
    table = Table(folder)
    original_df = table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('broken'), id) as id")
        )
    assert table.read().count() == 3
    table.replace(spark.range(1))
    assert (table.read().count(), original_df.count()) == (1, 3)


@pytest.mark.parametrize("partitioning", [None, partition_by_hash("k", 64)])
def test_merge_upserts_and_deletes_all_rows_per_key(spark, folder, partitioning):
    def make_df(*rows):
        return create_local_df(spark, rows, "k string, x int")

    table = Table(folder, partitioning)
    table.replace(make_df(("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4), (None, 5)))
    changes_df = build_replacement_changes(
        make_df(("a", 0), ("b", 0)).select("k"),
        make_df(("a", 7), ("a", 7), (None, 8), ("d", 9)),
    )
    for _ in range(2):
        table.merge(changes_df, ["k"])
        assert bag(table.read()) == {
            ("a", 7): 2,
            ("c", 4): 2,
            (None, 8): 1,
            ("d", 9): 1,
        }
    assert bag(spark.read.parquet(table.parquet_folder().uri)) == bag(table.read())


def test_partitioned_table_preserves_edge_case_values(spark, folder, monkeypatch):
    monkeypatch.setattr("gridpanel.sources.partitioned.PACKING_BYTES", 1)
    # The synthetic text values deliberately include invalid UTF-8.
    df = spark.range(0, 24_000, 1, 2).selectExpr(
        "nullif(id % 12, 5) as k",
        "get(array('', ' é ', string(x'ff00')), int(id % 4)) as text",
        "get(array(double('nan'), -0.0D, double('-inf')), int(id % 4)) as x",
        "date_add(date'0001-01-01', int(id % 12) * 300000) as day",
        "timestamp_micros(id % 12 * 123456789012345) as at",
        "if(id % 3 = 0, null, named_struct('n', 1, 'list', array(id % 2))) as nested",
        "if(id % 4 = 0, null, map('a', 1.25)) as amounts",
    )
    stored_df = Table(folder, "k").replace(df)
    string_exprs = [
        "hex(text)",
        *(f"string({name})" for name in df.columns if name != "text"),
    ]
    assert stored_df.dtypes == df.dtypes
    assert bag(stored_df.selectExpr(*string_exprs)) == bag(df.selectExpr(*string_exprs))
    assert len(stored_df.inputFiles()) == 12


def test_merge_ignores_stale_changes_even_after_delete(spark, folder):
    table = Table(folder)
    for change in [
        ("a", 5, True),
        ("b", 5, False),
        ("b", 6, False),
        ("a", 4, False),
        ("b", 1, False),
    ]:
        table.merge(
            create_local_df(spark, [change], "k string, at int, is_deleted boolean"),
            ["k"],
            ["at"],
        )
    assert bag(table.read()) == {("b", 6): 1}


def test_journal_returns_last_entry(folder):
    journal = Journal(folder)
    assert journal.last() == (0, None)
    for entry_number in range(1, 19):
        journal.add(entry_number, {"n": entry_number})
        assert journal.last() == (entry_number, {"n": entry_number})
    with pytest.raises(FileExistsError):
        journal.add(18, {})


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(5)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_round_trip_preserves_edge_case_values(spark, folder):
    texts = [
        'say "hi", é',
        "a\nb",
        "a\r\nb",
        "a\rb",
        " padded ",
        "back\\slash\\",
        "#1",
        '""',
        "NULL",
    ]
    floats = [
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
        1e-5,
        None,
        0.0,
        1e22,
        2 / 3,
        7.0,
    ]
    rows = [
        (text, date(1500 + 60 * n, 1, 1), x)
        for n, (text, x) in enumerate(zip(texts, floats))
    ]
    df = create_local_df(
        spark, [("", None, None), *rows[::-1]], "text string, day date, x double"
    )
    export_dir = export_csv({"t": df}, {"t": ["day"]}, folder)
    assert bag(read_csv(export_dir / "t", df.schema)) == bag(
        [*rows, (None, None, None)]
    )
    (content,) = read_visible_files(folder).values()
    assert [
        line[0] for line in csv.reader(io.StringIO(content.decode(), newline=""))
    ] == ["text", *texts, ""]
    assert content.endswith(b"\n,,\n")


def test_csv_parts_are_sorted_and_replace_previous_export(spark, folder):
    export_csv({"t": spark.range(5)}, {"t": ["id"]}, folder)
    export_csv(
        {"t": spark.range(400_000).selectExpr("xxhash64(id) as id")},
        {"t": ["id"]},
        folder,
    )
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('broken'), id) as id"
    )
    with pytest.raises(Exception, match="broken"):
        export_csv(
            {"t": spark.range(1), "u": failing_df}, {"t": ["id"], "u": ["id"]}, folder
        )
    parts = [
        content.split()
        for content in read_visible_files(get_latest_export(folder)).values()
    ]
    ids = [int(line) for part in parts for line in part[1:]]
    assert len(parts) > 1 and len(ids) == 400_000 and ids == sorted(ids)


def make_outputs(folder: Location, name: str) -> dict[str, Location]:
    local_path((folder / name / "inner").make() / name).write_text(name)
    return {"out": folder / name}


@pytest.mark.parametrize("steps_done", range(6))
def test_readers_see_one_complete_run_when_publish_is_interrupted(
    spark, folder, monkeypatch, steps_done
):
    target = Destination.at(spark, folder)
    remaining_steps = iter(range(steps_done))
    target.publish(make_outputs(folder, "one"), "r1")

    def inject_failure(func):
        def wrapper(*args, **kwargs):
            if next(remaining_steps, None) is None:
                raise OSError("stopped")
            func(*args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(delivery, "_transfer", inject_failure(delivery._transfer))
        patch.setattr(Journal, "add", inject_failure(Journal.add))
        target.publish(make_outputs(folder, "two"), "r2", "same data")
    name = "two" if steps_done > 2 else "one"
    assert read_visible_files(target.current()) == {f"out/inner/{name}": name.encode()}
    assert len(read_visible_files(target.latest)) <= 1

    target.publish(make_outputs(folder, "rebuilt"), "r2", "same data")
    name = "two" if steps_done > 1 else "rebuilt"
    assert target.current() == target.run_folder("r2")
    for location in (target.current(), target.latest):
        assert read_visible_files(location) == {f"out/inner/{name}": name.encode()}


def test_s3_uploads_reuse_client_and_request_server_side_encryption(monkeypatch):
    calls = []
    client = SimpleNamespace(
        upload_fileobj=lambda _, *args, **kwargs: calls.append((args, kwargs))
    )
    clients = [client]
    monkeypatch.setitem(
        sys.modules, "boto3", SimpleNamespace(client=lambda _: clients.pop())
    )
    file_systems = TaskFileSystems()
    for _ in range(2):
        # The bucket name is a test placeholder.
        file_systems.put(io.BytesIO(b"x"), "s3a://example-bucket/runs/r1/file")
    assert calls == 2 * [
        (
            ("example-bucket", "runs/r1/file"),
            {"ExtraArgs": {"ServerSideEncryption": "AES256"}},
        )
    ]


def test_failed_stage_is_retried_once_and_completed_stage_is_not_rerun(folder):
    calls = []

    def make_stage(name, num_failures):
        def run_stage():
            calls.append(name)
            if calls.count(name) <= num_failures:
                raise OSError("unavailable")
            return 7

        return run_stage

    stages = {
        name: make_stage(name, num_failures)
        for name, num_failures in zip("abcd", (0, 1, 5, 0))
    }
    for _ in range(2):
        actual = [
            (s.status, s.attempts, s.row_count)
            for s in resume_stages(Journal(folder), stages)
        ]
        assert actual == [
            ("done", 1, 7),
            ("done", 2, 7),
            ("failed", 2, None),
            ("skipped", 0, None),
        ]
        assert calls == list("abbcc")


def test_publish_supports_viewfs_mount_table(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./data", tmp_path.as_uri()
    )
    local_dir = Location.of(spark, str(tmp_path))
    make_outputs(local_dir, "one")
    mounted_dir = Location.of(spark, "viewfs://test/data")
    Destination.at(spark, mounted_dir, "p").publish({"out": mounted_dir / "one"}, "r1")
    assert read_visible_files(local_dir / "p/latest") == {"out/inner/one": b"one"}
