"""Cleaning, merging and refreshing stored tables, including crash recovery."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_feed, make_lines, read_output, rows
from tillsight.plans import refresh
from tillsight.plans.cleaning import clean_order_lines
from tillsight.segments.customers import customer_features
from tillsight.sources.journal import Journal
from tillsight.sources.stored_table import StoredTable
from tillsight.sources.tables import order_feed


def test_cleaning_accounts_for_every_row(spark, tmp_path):
    lines = make_lines(
        spark,
        {"row_id": 1, "profit": None, "month": 9},
        {"row_id": 1, "profit": math.nan, "month": 9},
        {"row_id": 1},
        *[{"row_id": 2, "ship_date": "pending"}] * 2,
        {"row_id": 3, "order_date": None, "ship_date": ""},
    )
    clean_order_lines(
        spark, make_lines(spark, {"order_date": "2020-01-01"}), str(tmp_path)
    )
    cleaned = clean_order_lines(spark, lines, str(tmp_path))
    assert read_output(tmp_path, "counts").to_dict("records") == [
        {"kept": 2, "quarantined": 2, "collapsed": 2}
    ]
    invalid_columns_by_id = dict(
        rows(cleaned.quarantine.select("row_id", "unreadable_columns"))
    )
    assert invalid_columns_by_id == {2: "ship_date", 3: "order_date,ship_date"}
    assert list(tmp_path.glob("lines/*/month=*")) == [
        tmp_path / "lines/year=2023/month=4"
    ]


def test_journal_ignores_partially_written_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() is None
    journal.append({"step": 1})
    # Simulate the partial file left behind by a crash during a write.
    (tmp_path / "0000000001.json.draft").write_text('{"ste')
    assert journal.latest() == {"step": 1}
    journal.append({"step": 2})
    assert journal.latest_or_append(dict) == {"step": 2}


def test_update_writes_only_changed_rows_and_preserves_reader_snapshot(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).create(
        spark.range(6).withColumn("x", F.lit(0)), ["id"]
    )
    original_paths = table.locations()
    snapshot_df = table.read()
    table.update(spark.range(4, 5).withColumn("x", F.lit(9)))
    *retained_paths, delta_path = table.locations()
    assert (retained_paths, spark.read.parquet(delta_path).count()) == (
        original_paths,
        1,
    )
    assert dict(rows(table.read())) == {0: 0, 1: 0, 2: 0, 3: 0, 4: 9, 5: 0}
    assert dict(rows(snapshot_df)) == dict.fromkeys(range(6), 0)


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).create(spark.range(3), ["id"])
    with pytest.raises(Exception, match="lost"):
        table.update(spark.range(2).filter(F.raise_error(F.lit("lost")).isNull()))
    assert table.read().count() == 3


def test_deltas_are_compacted_by_size_and_only_own_layers_expire(spark, tmp_path):
    def make_rows(start: int, end: int, value: int):
        return spark.range(start, end, 1, 1).withColumn("x", F.lit(value))

    (base_path,) = (
        StoredTable(spark, str(tmp_path))
        .create(make_rows(0, 5000, 0), ["id"])
        .locations()
    )
    table = StoredTable(spark, str(tmp_path), max_deltas=2, retention_seconds=0)
    for step in (1, 2, 3, 4):
        table.update(
            make_rows(step, step + 2, step),
            touched=spark.range(step - 1, step + 2, 1, 1),
        )
    assert (table.locations()[0], table.superseded()) == (base_path, [])
    assert len(table.locations()) <= 3
    assert dict(rows(table.read().filter("id < 7"))) == {4: 4, 5: 4, 6: 0}

    for _ in range(2):
        table.update(make_rows(5, 9000, 7))
    assert table.superseded() == [base_path]
    assert_same_rows(table.read().groupBy("x").count(), [(4, 1), (7, 8995)])


def test_apply_feed_writes_only_affected_rows(spark, lines, small_folder, tmp_path):
    refresh.build_store(lines, str(tmp_path))
    refresh.apply_feed(
        order_feed(spark, small_folder).orderBy("feed_id").limit(100), str(tmp_path)
    )
    for name, max_rows in (
        ("lines", 100),
        ("customer_features", 100),
        ("monthly_totals", 40),
    ):
        _, delta_path = StoredTable(spark, str(tmp_path / name)).locations()
        assert 0 < spark.read.parquet(delta_path).count() <= max_rows


def test_apply_feed_is_order_independent(spark, tmp_path):
    early_feed = make_feed(
        spark,
        (1, 1, {"sales": 111.0, "month": 1, "customer_id": "C7"}),
        (2, 1, {"row_id": 3}),
    )
    late_feed = make_feed(
        spark, (3, 48, {"sales": 222.0, "month": 2, "customer_id": "C8"})
    )
    for i, feeds in enumerate([(early_feed, late_feed), (late_feed, early_feed)]):
        refresh.build_store(make_lines(spark, {}, {}), folder := str(tmp_path / str(i)))
        for feed in feeds:
            refresh.apply_feed(feed, folder)
        merged_df, monthly_df, customers_df = (
            StoredTable(spark, f"{folder}/{name}").read()
            for name in ("lines", "monthly_totals", "customer_features")
        )
        assert_same_rows(
            merged_df.select("row_id", "sales"), [(1, 222.0), (2, 100.0), (3, 100.0)]
        )
        assert_same_rows(monthly_df.select("month", "sales"), [(2, 222.0), (4, 200.0)])
        assert_same_rows(
            customers_df.select("customer_id", "total_sales"),
            [("C8", 222.0), ("C1", 200.0)],
        )


def test_merge_feed_returns_row_counts_and_is_idempotent(spark, tmp_path):
    table = refresh.store_lines(
        make_lines(spark, {}, {"row_id": 1}, {"row_id": None}), str(tmp_path)
    )
    feed = make_feed(
        spark,
        (1, 5, {"profit": 1.0}),
        (2, 5, {"profit": None}),
        (3, 4, {}),
        (4, 0, {"row_id": 9}),
    )
    assert [refresh.merge_feed(table, feed) for _ in range(2)] == [(1, 1), (0, 2)]
    assert_same_rows(
        table.read().select("row_id", "profit"), [(1, None), (None, 10.0), (9, 10.0)]
    )


def test_refresh_skips_unaffected_months_and_deletes_empty_months(spark, tmp_path):
    lines = make_lines(spark, {"month": 1}, {"month": 2}, {"year": 2021})
    table = refresh.MONTHLY_TOTALS.store(lines, str(tmp_path))
    # Zero out sales so that recomputing an unaffected month would change its total.
    refresh.MONTHLY_TOTALS.refresh(
        table,
        lines.withColumn("sales", F.lit(0.0)),
        make_feed(spark, (1, 0, {"month": 3})),
    )
    expected = [(2021, 4, 100.0), (2023, 2, 100.0), (2023, 3, 100.0)]
    assert_same_rows(table.read().select("year", "month", "sales"), expected)
    assert sorted(rows(spark.read.parquet(table.locations()[-1]).select("month"))) == [
        (1,),
        (3,),
    ]


def test_interrupted_refresh_can_be_retried(spark, tmp_path, monkeypatch):
    lines = make_lines(
        spark, {}, {"customer_id": "C2", "discount": None}, {"customer_id": "C3"}
    )
    feed = make_feed(
        spark, (1, 0, {"row_id": 1, "customer_id": "C2", "order_id": "O2", "month": 5})
    )
    refresh.build_store(lines, str(tmp_path))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "merge_feed", raise_interrupted)
        refresh.apply_feed(feed, str(tmp_path))
    refresh.apply_feed(feed, str(tmp_path))

    merged_df, monthly_df, customers_df = (
        StoredTable(spark, str(tmp_path / name)).read()
        for name in ("lines", "monthly_totals", "customer_features")
    )
    assert_same_rows(
        customers_df.select("customer_id", "order_count"), [("C2", 2), ("C3", 1)]
    )
    assert_same_rows(customers_df, customer_features(merged_df).toArrow())
    assert_same_rows(monthly_df, refresh.monthly_totals(merged_df).toArrow())
