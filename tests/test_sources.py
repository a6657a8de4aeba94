import os
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter

from jobmart.feed.pages import page_inventory
from jobmart.session import configured
from jobmart.sources import database, landing, scratch
from jobmart.sources.database import Database
from jobmart.sources.files import Location
from jobmart.sources.store import Store
from jobmart.sources.tables import read_stored_tables
from tests.support import assert_same_rows, scanned, sorted_rows


def test_commit_is_atomic_and_old_snapshots_stay_readable(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish("a", spark.range(1))
    old_snapshot = store.snapshot()
    with store.commit() as txn:
        txn.replace("a", spark.range(2))
        txn.replace("b", spark.range(3))
        assert store.read("a").count() == 1 and "b" not in store.snapshot()
    assert (
        store.read("a").count(),
        store.read("b").count(),
        old_snapshot.read("a").count(),
    ) == (2, 3, 1)
    with pytest.raises(LookupError):
        old_snapshot.read("b")


def test_later_commit_fails_on_concurrent_write(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.commit() as txn:
        txn.replace("a", spark.range(1))
        store.publish("a", spark.range(2))
    assert store.read("a").count() == 2


def test_obsolete_folders_include_replaced_but_not_uncommitted_outputs(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish("kept", spark.range(1))
    store.publish("a", spark.range(1))
    replaced_folders = store.snapshot().folders("a")
    store.publish("a", spark.range(2))
    with store.commit() as txn:
        txn.replace("a", spark.range(3))
        assert store.obsolete_folders() == replaced_folders


def test_appended_output_is_compacted_periodically(spark, as_if_large):
    store = Store(spark)
    for num_rows in (1, 2, 3, 4):
        with store.commit() as txn:
            appended_df = txn.append(
                "a", spark.range(num_rows), fold=lambda df: df.distinct()
            )
            assert appended_df.count() == num_rows
    assert len(store.snapshot().folders("a")) == 2
    assert store.read("a").count() == 3 + 4


def test_staging_uses_shared_folder_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "other").write_text("kept")
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            with scratch.staged(spark, spark.range(3)) as staged_df:
                assert staged_df.count() == 3 and len(os.listdir(tmp_path)) == 2
    assert os.listdir(tmp_path) == ["other"]


def test_checkpoint_is_written_to_checkpoint_dir(spark):
    df = scratch.checkpoint(spark.range(3))
    checkpoint_path = (
        df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    assert checkpoint_path.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_storage(master):
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(mock_spark)
    with pytest.raises(RuntimeError, match=database.URL_SETTING):
        Database.embedded(mock_spark)


@pytest.fixture
def landed(tmp_path):
    # The malformed files are synthetic test data.
    files = {
        "run=1/page=1.json": '{"resultados":\n["ñ", 2]}'.encode(),
        "run=1/page=2/body.json": b"{}",
        "run=1/page=3.json": b"\xff\xfe\x00",
        "run=1/page=4.json": b"",
        "run=2/page=10.json": b"<html>",
        "run=2/notes.json": b"{}",
        "run=2/page=11.json.partial": b"{",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return str(tmp_path)


EXPECTED_INVENTORY = [
    (1, 1, 25, True, 2),
    (1, 2, 2, True, 0),
    (1, 3, 3, False, None),
    (2, 10, 6, False, None),
]


def test_run_and_page_are_parsed_from_landed_file_paths(spark, landed):
    assert (
        sorted_rows(page_inventory(landing.read_landed_pages(spark, landed)))
        == EXPECTED_INVENTORY
    )


def test_filters_landed_files_by_page_range(spark, landed):
    pages_df = landing.read_landed_pages(spark, landed, first_page=2, last_page=3)
    assert sorted_rows(page_inventory(pages_df)) == EXPECTED_INVENTORY[1:3]


def test_inventory_scans_folder_once_with_multiple_files_per_task(spark, tmp_path):
    (tmp_path / "run=1").mkdir()
    for page_number in range(201):
        (tmp_path / f"run=1/page={page_number}.json").write_text(
            "{}" if page_number else ""
        )
    settings = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.minPartitionNum": "2",
    }
    with configured(spark, settings), scanned(spark) as stages:
        inventory = sorted_rows(landing.build_file_inventory(spark, str(tmp_path)))
    assert inventory == [(1, page_number, 2, True, 0) for page_number in range(1, 201)]
    assert [(stage.rows, stage.tasks) for stage in stages if stage.rows] == [(200, 2)]


def test_inventory_handles_malformed_duplicate_and_corrupt_files(
    spark, landed, tmp_path
):
    assert (
        sorted_rows(landing.build_file_inventory(spark, landed)) == EXPECTED_INVENTORY
    )
    assert sorted_rows(landing.build_file_inventory(spark, landed, 4, 9)) == []

    # Synthetic test data: a duplicate page and a file with a checksum mismatch.
    (tmp_path / "run=1/page=2.json").write_text("{}")
    Location(spark, f"{landed}/run=3/page=2.json").write_text("{}")
    (tmp_path / "run=3/page=2.json").write_text("[]")
    corrupt_entry = (3, 2, 2, False, None)
    assert sorted_rows(landing.build_file_inventory(spark, landed)) == [
        *EXPECTED_INVENTORY,
        corrupt_entry,
    ]
    assert sorted_rows(landing.build_file_inventory(spark, landed, 2, 3)) == [
        *EXPECTED_INVENTORY[1:3],
        corrupt_entry,
    ]
    assert sorted_rows(landing.build_file_inventory(spark, f"{landed}/run=3")) == [
        corrupt_entry
    ]


def test_inventory_is_empty_for_empty_folder(spark, tmp_path):
    assert sorted_rows(landing.build_file_inventory(spark, str(tmp_path))) == []


def test_database_publish_is_idempotent(spark, awkward_dir):
    target = Database.embedded(spark)
    tables = read_stored_tables(spark, awkward_dir)
    database.publish(tables, target)
    database.publish(tables, target)
    length_predicates = [
        'LENGTH("codigo_vacante") < 3',
        'LENGTH("codigo_vacante") >= 3',
    ]
    for predicates in (None, length_predicates):
        for published_df, source_df in zip(
            database.read_tables(spark, target, predicates), tables
        ):
            assert_same_rows(published_df, source_df)


def test_duplicate_inserts_are_not_published(spark, awkward_dir, monkeypatch):
    def insert_twice(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    target = Database.embedded(spark)
    tables = read_stored_tables(spark, awkward_dir)
    database.publish(tables, target)
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(DataFrameWriter, "jdbc", insert_twice)
    with pytest.raises(RuntimeError, match="does not hold"):
        database.publish(
            tables._replace(prestadores=tables.prestadores.distinct()), target
        )
    assert_same_rows(
        database.read_tables(spark, target).prestadores, tables.prestadores
    )


def test_database_loads_from_settings_and_omits_password_from_repr(spark):
    # The URL and password are dummy test values.
    settings = {
        database.URL_SETTING: "jdbc:mysql://db.example/jobs",
        f"{database.PROPERTY_PREFIX}password": "not-a-real-password",
        database.CONNECTIONS_SETTING: "16",
    }
    assert Database.from_settings(spark) is None
    with configured(spark, settings):
        target = Database.from_settings(spark)
    assert (target.url, target.connections) == ("jdbc:mysql://db.example/jobs", 16)
    assert target.properties == {"password": "not-a-real-password"}
    assert "password" not in repr(target)


def test_compact_checkpoint_partition_count_scales_with_size(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(1_000, numPartitions=3 * parallelism)
    for target_bytes, expected_partitions in [
        (scratch.PACKED_BYTES, parallelism),
        (1, 3 * parallelism),
    ]:
        monkeypatch.setattr(scratch, "PACKED_BYTES", target_bytes)
        compacted_df = scratch.compact_checkpoint(df)
        assert compacted_df.rdd.getNumPartitions() == expected_partitions
        assert compacted_df.schema == df.schema and sorted_rows(
            compacted_df
        ) == sorted_rows(df)
    assert scratch.compact_checkpoint(df.limit(0)).collect() == []
