"""Tests for result stores: atomic writes, idempotency and lossless compaction."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from beatwatch import scratch
from beatwatch.jobs import threat_history
from beatwatch.sources import files
from beatwatch.sources.increments import IncrementalTable
from beatwatch.sources.stores import DEFAULT_TABLE, Store
from tests.builders import time_at, make_event, events
from tests.compare import assert_same_rows, sorted_rows

WEEK = 7 * 24 * 3600


def test_version_is_written_only_once(spark, tmp_path):
    store = Store(spark, str(tmp_path), {DEFAULT_TABLE: "id bigint"})
    assert store.latest().isEmpty()
    assert store.write({DEFAULT_TABLE: spark.range(3)}, version=4)
    assert not store.write({DEFAULT_TABLE: spark.range(9)}, version=4)
    assert store.versions() == [4]
    assert store.latest().count() == 3


def test_multi_table_write_is_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path), {"left": "id bigint", "right": "id bigint"})
    store.write({"left": spark.range(1), "right": spark.range(1)})
    failing_df = spark.range(1).select(
        raise_error(lit("disk full")).cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        store.write({"left": spark.range(5), "right": failing_df})
    assert store.latest("left").count() == 1

    store.write({"left": spark.range(2), "right": spark.range(2)})
    assert store.latest("left").count() == 2


def test_retention_deletes_only_versions_written_by_current_run(spark, tmp_path):
    Store(spark, str(tmp_path), {DEFAULT_TABLE: "id bigint"}).write(
        {DEFAULT_TABLE: spark.range(1)}
    )
    store = Store(spark, str(tmp_path), {DEFAULT_TABLE: "id bigint"})
    for _ in range(2):
        store.write({DEFAULT_TABLE: spark.range(1)})
    store.retain(store.commits()[-1:])
    assert store.versions() == [0, 2]
    assert len(list((tmp_path / DEFAULT_TABLE).iterdir())) == 2


@pytest.mark.parametrize("keys", [["key"], []])
def test_compaction_preserves_table_contents(spark, tmp_path, keys):
    schema = "key string, latest int, total bigint"
    table = IncrementalTable(
        spark, str(tmp_path), schema, keys, {"total": F.sum}, compact_every=3
    )
    input_rows = [(["a", None][i % 2], i if i < 10 else None, 1) for i in range(11)]
    for version, row in enumerate(input_rows):
        columns = [
            lit(value).cast(dtype)
            for value, dtype in zip(row, ["string", "int", "bigint"])
        ]
        assert table.add(
            spark.range(1).select(*columns).toDF("key", "latest", "total"), version
        )

    expected = [("a", None, 6), (None, 9, 5)] if keys else input_rows
    assert set(sorted_rows(table.read())) == set(expected)
    assert table.read().count() == len(expected)
    assert table.log().select("version").distinct().count() == 3


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    two_days_df = events(
        spark, [make_event(1), make_event(2, 60), make_event(3, 86_400)]
    )
    threat_history.backfill(two_days_df, str(tmp_path))
    history_df = threat_history.backfill(
        events(spark, [make_event(1), make_event(4)]), str(tmp_path)
    )
    assert sorted_rows(history_df.select("window_start", "crime_count")) == [
        (time_at(), 2),
        (time_at(days=1), 1),
    ]
    assert list(tmp_path.rglob("window_date=2025-03-04"))


def test_weekly_loads_are_resumable_and_idempotent(spark, tmp_path):
    late_event = make_event(4, received_at=time_at(2 * WEEK))
    null_time_event = make_event(5, WEEK, event_time=None)
    archive_df = events(
        spark,
        [make_event(1), make_event(2), make_event(3), late_event, null_time_event],
    )

    def open_history():
        return threat_history.ThreatHistory(spark, str(tmp_path))

    assert open_history().load(archive_df, before=date(2025, 3, 12)) == [
        date(2025, 3, 3)
    ]
    assert open_history().read().first().threat_level == "🟡 MODERATE"
    assert open_history().load(archive_df) == [date(2025, 3, 17)]
    snapshot = open_history().read().toArrow()
    assert sorted_rows(snapshot) == [
        (time_at(), "Alder", 4, "🔴 CRITICAL", date(2025, 3, 3), date(2025, 3, 17))
    ]
    assert open_history().load(archive_df) == []
    assert_same_rows(open_history().read(), snapshot)


@pytest.mark.parametrize("compact_every", [2, 16])
def test_midweek_incremental_loads_match_full_load(spark, tmp_path, compact_every):
    late_fields = {"event_time": time_at()}
    rows = [
        make_event(1),
        make_event(2, city=None),
        make_event(3),
        make_event(4, 90),
        make_event(5, WEEK, **late_fields),
    ]
    rows += [
        make_event(6, WEEK, **late_fields),
        make_event(7, WEEK, city=None, **late_fields),
    ]
    incremental, full = (
        threat_history.ThreatHistory(spark, str(tmp_path / n)) for n in "ab"
    )
    incremental.table.compact_every = compact_every
    for row_count in (2, 5, 7):
        assert incremental.load(events(spark, rows[:row_count]))
    full.load(events(spark, rows))
    assert_same_rows(incremental.read(), full.read())
    assert incremental.read().agg(F.sum("crime_count")).first()[0] == len(rows)


def test_staging_folder_is_deleted_on_exit(spark):
    with scratch.staging_folder(spark, "work") as folder:
        spark.range(1).write.parquet(folder)
        assert files.exists(spark, folder)
    assert not files.exists(spark, folder)


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.scratch_folder(spark, "work").startswith(f"{checkpoint_dir}/work-")
    df, metrics = scratch.materialize_with_metrics(spark.range(5), total=F.sum("id"))
    assert (df.count(), metrics.total) == (5, 10)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_never_falls_back_to_a_local_folder():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
