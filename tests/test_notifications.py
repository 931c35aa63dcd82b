"""Delivery reports and the per-host histogram against DuckDB on the odd tables."""

from __future__ import annotations

from oracle import assert_same
from tessera.plans import notifications


def test_reports_match_duckdb(spark, odd_dir):
    assert_same(notifications.message_redelivery_report(spark, odd_dir), odd_dir,
                notifications.MESSAGE_REDELIVERY_SQL, digits=6)
    assert_same(notifications.notification_delay_report(spark, odd_dir), odd_dir,
                notifications.NOTIFICATION_DELAY_SQL, digits=6)


def test_landing_and_digit_reports_match_duckdb(spark, odd_dir):
    from tessera.plans import images, objects

    assert_same(objects.object_arrival_report(spark, odd_dir), odd_dir, objects.OBJECT_ARRIVAL_SQL)
    assert_same(images.digit_class_balance(spark, odd_dir), odd_dir, images.DIGIT_CLASS_BALANCE_SQL)


def test_arrival_reconciliation(spark, odd_dir, mid_dir):
    for tables in (odd_dir, mid_dir):
        found = notifications.arrival_reconciliation(spark, tables)
        assert_same(found, tables, notifications.ARRIVAL_RECONCILIATION_SQL)
        assert found.where("not stored and n_events + n_messages = 0").count() == 0
        assert found.where("stored").count() == spark.read.parquet(f"{tables}/text_objects.parquet").count()


def test_object_versions(spark, odd_dir, mid_dir):
    for tables in (odd_dir, mid_dir):
        assert_same(notifications.object_version_history(spark, tables), tables, notifications.OBJECT_VERSION_HISTORY_SQL)


def test_versions_end_at_the_next_change(spark, tmp_path):
    from datetime import datetime

    bucket, day = "landing-zone-7f3a", datetime(2024, 1, 1, 10)
    # made-up notifications for the test
    events = [("1", "a", 1, "OBJECT_FINALIZE", day), ("2", "a", 2, "OBJECT_FINALIZE", day), ("2", "a", 2, "OBJECT_FINALIZE", day),
              ("3", "a", 2, "OBJECT_METADATA_UPDATE", day.replace(day=2)), ("4", "a", 2, "OBJECT_DELETE", day.replace(day=5)),
              ("5", "a", 3, "OBJECT_FINALIZE", day.replace(day=5, hour=11)), ("6", "b", 1, "OBJECT_FINALIZE", day)]
    spark.createDataFrame([(*event, bucket) for event in events], "event_id string, name string, generation long, event_type string, "
                          "event_time timestamp, bucket string").write.parquet(str(tmp_path / "object_events.parquet"))
    got = {r.event_id: (r.valid_from, r.valid_to) for r in notifications.object_version_history(spark, str(tmp_path)).collect()}
    assert got == {"1": (day, day), "2": (day, day.replace(day=5)), "5": (day.replace(day=5, hour=11), None), "6": (day, None)}
