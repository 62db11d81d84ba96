"""Tests that compare sketches and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from cardvigil.analytics.investigation import stratified_sample
from cardvigil.analytics.queries import review_sample
from cardvigil.dataset import Dataset
from cardvigil.loads.sql import BLACKLIST_ENTRIES_SQL, KEYED_FACTS_SQL
from cardvigil.rules.sql import CITIES_SQL, HITS_SQL
from cardvigil.runtime.frames import create_local_df
from cardvigil.sketches import active_cards, queries
from cardvigil.sketches.distributions import (
    compute_amount_quantiles,
    find_heavy_hitters,
)
from tests.made_up import day
from tests.support import connect_duckdb, get_data_dir, collect_row_counts


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else get_data_dir("sf0.01")


def run_sql(folder, sql):
    return connect_duckdb(folder).execute(sql).fetchall()


def get_cards_by_city_and_day(folder):
    sql = f"""SELECT terminal_city, CAST(trans_date AS DATE), list(card_key)
                  FROM ({KEYED_FACTS_SQL}) JOIN ({CITIES_SQL}) USING (terminal)
                  WHERE card_key IS NOT NULL AND trans_date IS NOT NULL GROUP BY ALL"""
    return {(city, event_day): cards for city, event_day, cards in run_sql(folder, sql)}


def approx_expected_card_count(cards, city, last_day, days):
    in_range = (
        card_keys
        for (event_city, event_day), card_keys in cards.items()
        if event_city == city and 0 <= (last_day - event_day).days < days
    )
    return pytest.approx(len(set().union(*in_range)), rel=0.03)


def test_active_cards(spark, folder):
    cards = get_cards_by_city_and_day(folder)
    rows = queries.approx_active_cards(spark, folder).collect()
    assert {(row.terminal_city, row.event_day): row.transactions for row in rows} == {
        k: len(v) for k, v in cards.items()
    }
    for city, event_day, _, daily, weekly in rows:
        assert (daily, weekly) == (
            approx_expected_card_count(cards, city, event_day, 1),
            approx_expected_card_count(cards, city, event_day, 7),
        )


def test_daily_summaries_support_arbitrary_date_ranges(
    spark, warehouse, awkward_folder
):
    dataset = Dataset(spark, awkward_folder)
    cards = get_cards_by_city_and_day(awkward_folder)
    summaries = active_cards.store_daily_summaries(
        warehouse, dataset.facts(), dataset.cities()
    ).read()
    rows = active_cards.count_active_cards_between(
        summaries, day(14), day(15)
    ).collect()
    assert rows and all(
        row.cards == approx_expected_card_count(cards, row.terminal_city, day(15), 2)
        for row in rows
    )


def test_amount_quantiles(spark, folder):
    sql = f"""SELECT oper_type, oper_result, list(amt ORDER BY amt) FROM ({KEYED_FACTS_SQL})
                 WHERE amt IS NOT NULL GROUP BY ALL"""
    exact = {
        (oper_type, result): amounts
        for oper_type, result, amounts in run_sql(folder, sql)
        if None not in (oper_type, result)
    }
    for row in queries.approx_amount_quantiles(spark, folder).collect():
        amounts = exact.pop((row.oper_type, row.oper_result))
        assert (row.transactions, row.min_amt, row.max_amt) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = len(amounts) / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
    assert not exact


def test_quantiles_preserve_precision_of_large_amounts(spark):
    amounts = [
        Decimal("0.01"),
        Decimal("1234567890123456.78"),
        Decimal("9999999999999999.99"),
    ]
    columns = {"oper_type": "string", "oper_result": "string", "amt": "decimal(18,2)"}
    row = compute_amount_quantiles(
        create_local_df(spark, [("a", "b", amount) for amount in amounts], columns)
    ).first()
    assert [row.p50, row.p99] == amounts[1:]
    close_amounts = [
        Decimal("9500000000000000.00") + Decimal(cents) / 100 for cents in range(1, 101)
    ]
    row = compute_amount_quantiles(
        create_local_df(
            spark, [("a", "b", amount) for amount in close_amounts], columns
        )
    ).first()
    assert [row.p50, row.p90, row.p99] == [
        close_amounts[49],
        close_amounts[89],
        close_amounts[98],
    ]


def test_heavy_hitters(spark, folder):
    rows = run_sql(
        folder, "SELECT trim(card_num, ' '), terminal FROM card_transactions"
    )
    counts = Counter(
        key
        for row in rows
        for key in zip(("card", "terminal"), row, strict=True)
        if key[1] is not None
    )
    estimates = {
        (key_type, value): count
        for key_type, value, count in queries.approx_heavy_hitters(
            spark, folder
        ).collect()
    }
    assert estimates.keys() >= {
        key for key, count in counts.items() if count >= len(rows) / 500
    }
    assert all(
        counts[key] >= len(rows) / 1000 >= abs(count - counts[key])
        for key, count in estimates.items()
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    card_expr = """CASE WHEN id < 200000 THEN NULL WHEN id < 201200 THEN 'heavy' WHEN id < 201799 THEN 'light'
                   ELSE string(id) END"""
    df = spark.range(600_000).selectExpr(
        f"{card_expr} AS card_num", "CAST(NULL AS string) AS terminal"
    )
    ((_, value, estimate),) = find_heavy_hitters(df, share=0.002).collect()
    assert (value, estimate) == ("heavy", pytest.approx(1200, abs=120))


def test_blacklist_screen(spark, folder):
    sql = f"""SELECT client_id, passport_num FROM bank_clients
                 SEMI JOIN ({BLACKLIST_ENTRIES_SQL}) USING (passport_num)"""
    exact = set(run_sql(folder, sql))
    actual = set(collect_row_counts(queries.approx_blacklist_screen(spark, folder)))
    assert exact and exact <= actual and len(actual - exact) <= 5


def test_sample_covers_every_stratum(spark, awkward_folder):
    hits = set(
        run_sql(
            awkward_folder,
            f"SELECT rule, CAST(trans_date AS DATE), trans_id FROM ({HITS_SQL})",
        )
    )
    stratum_sizes = Counter((rule, event_day) for rule, event_day, _ in hits)
    sample = review_sample(spark, awkward_folder).collect()
    assert len(
        {(row.rule, row.event_day, row.trans_id) for row in sample} & hits
    ) == len(sample)
    for stratum, size in stratum_sizes.items():
        weights = [
            row.weight
            for row in sample
            if (row.rule, row.event_day) == stratum and row.stratum_size == size
        ]
        assert (len(weights), sum(weights)) == (min(size, 10), pytest.approx(size))


def test_sample_is_uniform_and_independent_of_row_order(spark):
    hits = spark.range(20_000).selectExpr(
        "'rule' AS rule",
        "string(id) AS trans_id",
        "DATE'2024-01-01' + int(id / 100) AS trans_date",
    )
    sample = collect_row_counts(stratified_sample(hits, 10), "int(trans_id)")
    assert sample == collect_row_counts(
        stratified_sample(hits.union(hits).repartition(5), 10), "int(trans_id)"
    )
    assert sum(trans_id % 100 < 50 for (trans_id,) in sample) / len(
        sample
    ) == pytest.approx(0.5, abs=0.04)
