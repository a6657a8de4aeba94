"""Tests for all streaming queries, with out-of-order batches and failures around commits."""

import json
import os
import shutil
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from jobmart import catalog
from jobmart.feed.records import count_statuses_by_page, validate
from jobmart.plans.warehouse import Warehouse
from jobmart.reports.providers import with_link_counts
from jobmart.sources.landing import stream_landed_pages
from jobmart.sources.store import Store
from jobmart.sources.tables import (
    read_pages,
    read_stored_tables,
    read_table,
    stream_table,
)
from jobmart.streaming import activity, alerts, feed, queries
from tests import awkward
from tests.support import (
    START,
    add_file,
    assert_same_rows,
    page,
    make_posting,
    rows_of,
    run_sql,
    select,
    sorted_rows,
    update,
    write_tables,
)

SQL = catalog.get_equivalent_sql()
STREAMING_QUERIES = [name for name in SQL if name.startswith("stream_")]
FAILURE_POINTS = (None, "before the commit", "after the commit", None)


@contextmanager
def stopping(moment):
    """Inject and expect a failure after the next batch's writes, before Spark marks it complete."""
    original_commit = Store.commit

    @contextmanager
    def failing_commit(store, batch):
        with original_commit(store, batch) as txn:
            yield txn
            if moment == "before the commit":
                raise OSError("stopped")
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="stopped"):
            yield


def run_in_batches(data_dir, source_table, run_query):
    """Write the source table in batches and yield the result of ``run_query`` after each."""
    tables = awkward.tables(seed=2)
    rows = tables.pop(source_table)
    write_tables(data_dir, **tables)
    for index, failure_point in enumerate(FAILURE_POINTS):
        add_file(data_dir, source_table, rows[index :: len(FAILURE_POINTS)])
        if failure_point:
            with stopping(failure_point):
                run_query()
        yield run_query()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_each_batch_publishes_cumulative_result(spark, tmp_path, as_if_large, name):
    def run_query():
        return catalog.run(name, spark, str(tmp_path), output=str(tmp_path / "output"))

    source_table = (
        "feed_pages" if name == "stream_crawl_sessions" else "posting_updates"
    )
    for published_df in run_in_batches(tmp_path, source_table, run_query):
        assert_same_rows(published_df, run_sql(str(tmp_path), SQL[name]))


def test_landed_files_load_in_sequential_batches(spark, tmp_path):
    (tmp_path / "run=1").mkdir()
    for page_number in (10, 2):
        body = json.dumps(
            {"resultados": [{"CODIGO_VACANTE": "a", "CARGO": f"page {page_number}"}]}
        )
        (tmp_path / f"run=1/page={page_number}.json").write_text(body)
    pages_df = stream_landed_pages(spark, str(tmp_path), pages_per_batch=1)
    warehouse = feed.incremental_load(pages_df, Warehouse(spark)).catch_up()
    assert warehouse.snapshot().batch == 1
    assert rows_of(warehouse.tables().vacantes.select("cargo")) == [("page 10",)]


def test_late_arriving_page_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_session_sizes(*minutes):
        rows = [page(n, "{}", fetched_at=START + timedelta(minutes=n)) for n in minutes]
        add_file(tmp_path, "feed_pages", rows)
        sessions_df = queries.stream_crawl_sessions(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return [row.pages for row in sessions_df.orderBy("started_at").collect()]

    assert ingest_and_get_session_sizes(0, 60, 91) == [1, 1, 1]
    assert ingest_and_get_session_sizes(30, 0) == [3, 1]


def test_new_posting_alert_is_emitted_once(spark, tmp_path):
    data_dir = write_tables(tmp_path, vacantes=[make_posting("stored")])
    output_dir = f"{tmp_path}/output"
    for batch in (
        [update(1, "new"), update(2, "stored")],
        [update(1, "new"), update(3, "new")],
    ):
        add_file(tmp_path, "posting_updates", batch)
        queries.stream_new_postings(spark, data_dir, output_dir)
    alerts_df = Store(spark, output_dir).read(alerts.ANNOUNCEMENTS)
    assert sorted_rows(alerts_df.select("codigo_vacante", "update_id")) == [("new", 1)]


def test_processes_new_file_with_old_modification_time(spark, tmp_path):
    for update_id, modified_at in enumerate([START, START - timedelta(days=30)]):
        add_file(tmp_path, "posting_updates", [update(update_id, "a")])
        times = (modified_at.timestamp(), modified_at.timestamp())
        os.utime(tmp_path / f"posting_updates.parquet/{update_id}.parquet", times)
        activity_df = queries.stream_daily_activity(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert activity_df.first().updates == 2


def test_polling_job_processes_files_as_they_arrive(spark, tmp_path):
    store = Store(spark)
    updates_df = stream_table(spark, write_tables(tmp_path), "posting_updates")
    query = activity.daily_activity(updates_df, store).start(every="100 milliseconds")
    try:
        for count in (1, 2):
            add_file(tmp_path, "posting_updates", [update(count, "a")])
            # The first call may return after a trigger that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert store.read(activity.DAILY_ACTIVITY).first().updates == count
    finally:
        query.stop()


def test_rejects_store_with_missing_checkpoint(spark, tmp_path):
    for update_id in (1, 2):
        add_file(tmp_path, "posting_updates", [update(update_id, "a")])
        queries.stream_daily_activity(spark, str(tmp_path), f"{tmp_path}/output")
    shutil.copytree(
        tmp_path / "output", tmp_path / "copy", ignore=lambda *_: ["_checkpoint"]
    )
    with pytest.raises(Exception, match="checkpoint"):
        queries.stream_daily_activity(spark, str(tmp_path), f"{tmp_path}/copy")


def test_batch_evaluates_only_updated_postings_and_those_crossing_stale_cutoff(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "output"))
    batches = [
        (
            {"old": 0, "back": 1, "fading": 6, "fresh": 20},
            "back fading fresh old",
            "back old",
        ),
        ({"back": 21}, "back fading", "fading old"),
    ]
    for day_by_code, expected_evaluated, expected_stale in batches:
        rows = [
            update(day, code, seen_at=START + timedelta(day))
            for code, day in day_by_code.items()
        ]
        add_file(tmp_path, "posting_updates", rows)
        stale_df = queries.stream_stale_postings(spark, str(tmp_path), store.root)
        written_df = spark.read.parquet(
            store.snapshot().folders(activity.STALE_POSTINGS)[-1]
        )
        assert [row[0] for row in sorted_rows(written_df)] == expected_evaluated.split()
        assert [row[0] for row in sorted_rows(stale_df)] == expected_stale.split()
