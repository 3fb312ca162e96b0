"""Test the contents of the serving store's outbox and how it is scanned."""

import re

from clickloom.session import with_settings
from clickloom.sources.stores import LiveStore
from clickloom.storage.commits import Delivery
from tests.support import at, bag, make_events_df

NOW = at("12:30:00")


def get_undelivered_after_batch(store, events_df, batch_id=0):
    store.add_events(
        events_df,
        NOW,
        Delivery("log", batch_id),
        store.totals_with(events_df),
        for_serving=True,
    )
    return store.undelivered(store.commits.newest(), NOW)


def test_changed_minutes_scan_pushes_down_filter_to_skip_all_time_entries(
    spark, tmp_path, capsys
):
    entries_df = get_undelivered_after_batch(
        LiveStore(spark, str(tmp_path)), make_events_df(spark, [{"ts": at("12:00:00")}])
    )
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        entries_df.explain()
    assert re.search(
        r"PushedFilters: \[[^\]]*IsNull\(counter_key\)", capsys.readouterr().out
    )


def test_delivers_null_timestamp_duplicate_and_empty_events(spark, tmp_path):
    store = LiveStore(spark, str(tmp_path))
    edge_cases = [
        {"ts": at("12:00:00")},
        {"ts": at("12:01:00"), "event_type": "", "user_id": ""},
        {},
    ]
    for batch_id, rows in enumerate([edge_cases * 2, [], edge_cases]):
        entries_df = get_undelivered_after_batch(
            store, make_events_df(spark, rows), batch_id
        )
        assert bag(entries_df) == bag(store.entries(NOW)) != {}
