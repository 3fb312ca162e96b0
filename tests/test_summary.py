"""Test incremental, per-batch updates to the summary of the all-time counters."""

from clickloom.operators import summary
from clickloom.session import with_settings
from tests.support import make_events_df, frame, collect_tuples

TOTALS_SCHEMA = f"{summary.SUMMARY_SCHEMA}, is_new int"


def run_summary_update(spark, previous_rows, totals, event_count):
    changed_df = frame(spark, totals, TOTALS_SCHEMA).selectExpr(
        "family", "name", "n", "is_new = 1 AS is_new"
    )
    updated_df = summary.update_summary(
        frame(spark, previous_rows, summary.SUMMARY_SCHEMA),
        changed_df,
        make_events_df(spark, [{}] * event_count),
    )
    return sorted(collect_tuples(updated_df), key=repr)


def test_update_scans_previous_summary_and_events_once(spark, tmp_path, capsys):
    def round_trip_parquet(name, df):
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    counters_df = frame(spark, [("top_pages", "/", 1)], summary.SUMMARY_SCHEMA)
    totals_df = round_trip_parquet(
        "totals", counters_df.selectExpr("*", "n = 1 AS is_new")
    )
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        summary.update_summary(
            round_trip_parquet("before", counters_df),
            totals_df,
            round_trip_parquet("events", make_events_df(spark, [{}])),
        ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("/before]"),
        plan.count("/events]"),
        plan.count("TakeOrderedAndProject"),
    ) == (1, 1, 2)


def test_top_n_limit_applies_only_to_pages_and_users_with_separate_tiebreakers(spark):
    families = ("top_pages", "events_per_user", "device_counts", "event_type_counts")
    previous_rows = [
        (family, name, 2) for family in families for name in ("", "b", "d", "f", "h")
    ]
    totals = [
        (family, *total)
        for family in families
        for total in (("a", 2, 1), ("g", 2, 1), ("d", 3, 0))
    ]
    sizes = [
        ("sizes", "top_pages", 5),
        ("sizes", "events_per_user", 5),
        ("sizes", "user_events", 10),
    ]
    tied_names = ["", *"abfgh"]
    retained_names = dict(
        zip(families, ("hgfb", ["", *"abf"], tied_names, tied_names), strict=True)
    )
    expected = [
        *((family, "d", 3) for family in families),
        *(
            (family, name, 2)
            for family, names in retained_names.items()
            for name in names
        ),
        ("sizes", "top_pages", 7),
        ("sizes", "events_per_user", 7),
        ("sizes", "user_events", 15),
    ]
    assert run_summary_update(spark, previous_rows + sizes, totals, 5) == sorted(
        expected, key=repr
    )


def test_update_preserves_nulls_and_removes_duplicates(spark):
    edge_cases = [
        (family, *count)
        for family in ("device_counts", "top_pages")
        for count in ((None, 1), ("", None), ("x", 0))
    ]
    assert run_summary_update(spark, edge_cases * 2, [], 0) == sorted(
        edge_cases, key=repr
    )
    assert run_summary_update(spark, [], [], 0) == []
