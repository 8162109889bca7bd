"""Test each business rule on a few rows with hand-computed expected results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from shelfkin.assortments.offers import is_on_offer
from shelfkin.features.tables import FEATURE_COLUMN, filter_features
from shelfkin.functions.keys import class_key, sku_to_product_number
from shelfkin.functions.seasons import (
    season_correspondence,
    season_family,
    season_group,
    season_year,
)
from shelfkin.sales.till import sales_by_store_week
from shelfkin.scope import DEFAULT_SCOPE, DateRange
from shelfkin.slices import SLICE_SCHEMA, Slices
from shelfkin.sources.literal import create_literal_df
from shelfkin.supply.inventory import (
    INVENTORY_BUCKET_COLUMNS,
    inventory_buckets,
    aggregate_weekly_stock,
)
from shelfkin.supply.receipts import receipts_weekly
from tests.support import to_multiset, to_tuples, write_tables


def test_season_codes(spark):
    cases = [
        ("C2", "basic", 0, "basic"),
        ("C3", "basic", 2012, "basic"),
        ("C10", "basic", 2019, "basic"),
        ("F1", "fall", 0, "fw"),
        ("F2", "fall", 2012, "fw"),
        ("F10", "fall", 0, "fw"),
        ("H9", "winter", 2019, "fw"),
        ("U4", "summer", 2014, "ss"),
        ("S6\n", "spring", 0, "ss"),
        ("f7", "special", 0, None),
        (" S7", "special", 0, None),
        ("", "NA", 0, None),
        (None, "special", 0, None),
    ]
    code = col("code")
    codes_df = create_literal_df(spark, [case[:1] for case in cases], "code string")
    family = season_family(code)
    assert (
        to_tuples(
            codes_df.select(code, family, season_year(code), season_group(family))
        )
        == cases
    )


def test_season_correspondence(spark):
    cases = [
        ("fall", 2017, "current"),
        ("fall", 2018, "current"),
        ("fall", 2016, "aged"),
        ("NA", 0, "aged"),
    ]
    cases += [("special", 0, "special"), (None, None, "special")]
    seasons_df = create_literal_df(
        spark, [case[:2] for case in cases], "family string, year int"
    )
    assert (
        to_tuples(
            seasons_df.select(
                "*", season_correspondence(col("family"), col("year"), lit(201753))
            )
        )
        == cases
    )


def test_product_number_and_class_key(spark):
    df = create_literal_df(
        spark,
        [(12345678, 1, 2), (999, 1, None), (7, None, 2)],
        "sku bigint, div int, ln int",
    )
    keys_df = df.select(sku_to_product_number("sku"), class_key("div", "ln", "ln"))
    assert to_tuples(keys_df) == [("12345", "1_2_2"), ("", None), ("", None)]


def test_is_on_offer_counts_stock_within_year_and_movements_in_any_week(spark):
    offers = [(201701, 1, 0, 0), (201801, 0, 1, 0), (201601, 0, 0, 2)]
    non_offers = [
        (201801, 5, 0, 0),
        (201700, 5, 0, 0),
        (201701, 0, 0, 1),
        (201701, -1, -1, 0),
    ]
    schema = "wk_nbr int, on_hand_inv_units int, sold_qty int, ttl_receipt_units int"
    assert (
        to_tuples(
            create_literal_df(spark, offers + non_offers, schema).where(
                is_on_offer(DEFAULT_SCOPE)
            )
        )
        == offers
    )


def test_on_hand_stock_with_null_sub_type_is_excluded_from_buckets(spark, tmp_path):
    cases = [
        ("H", "A", 1),
        ("H", None, 2),
        ("H", "R", 4),
        ("H", "D", 8),
        ("H", "N", 16),
    ]
    cases += [("I", None, 32), ("O", "A", 64)]
    rows = [
        {
            "sku_id": 1,
            "wk_end_dt": date(2017, 6, 3),
            "ins_typ_cd": stock_type,
            "ins_sub_typ_cd": sub_type,
            "ttl_un_qt": units,
        }
        for stock_type, sub_type, units in cases
    ]
    stock_df = aggregate_weekly_stock(
        spark, write_tables(tmp_path, weekly_inventory=rows)
    )
    assert to_tuples(stock_df.select(*INVENTORY_BUCKET_COLUMNS)) == [(1, 24, 32, 64)]


@pytest.mark.parametrize(("count_master_repeats", "units"), [(True, 36), (False, 3)])
def test_duplicate_master_rows_fan_out_sales_unless_disabled(
    spark, tmp_path, count_master_repeats, units
):
    sale = {
        "wknbr": 201705,
        "trandt": date(2017, 3, 1),
        "trantypeind": "S",
        "chain_ind": "S",
        "fmtsbtyp": "A",
    }
    sale |= {"dvsnnbr": 5, "prodirlnbr": 7, "orignlfcltynbr": 9}
    tables = write_tables(
        tmp_path,
        pos_detail=[sale | {"unitqty": 0}, sale | {"unitqty": 2}],
        item_master=[{"prd_irl_no": 7}] * 2,
        product_seasons=[{"prd_irl_no": 7}] * 3,
        facilities=[{"fty_id_no": 9}] * 2,
    )
    scope = replace(DEFAULT_SCOPE, count_master_repeats=count_master_repeats)
    assert to_tuples(sales_by_store_week(spark, tables, scope).select("sold_qty")) == [
        (units,)
    ]


def test_date_ranges_are_configurable(spark, odd_tables):
    week = DateRange(date(2017, 1, 22), date(2017, 1, 28))
    scope = replace(DEFAULT_SCOPE, receipt_days=week, stock_days=week)
    assert to_tuples(
        receipts_weekly(spark, odd_tables, scope).select("wk_nbr").distinct()
    ) == [(201652,)]
    assert to_tuples(
        inventory_buckets(spark, odd_tables, scope).select("wk_end_dt").distinct()
    ) == [(week.last,)]


def test_feature_filters(spark):
    totals = {
        "bounds": [0, 1, 20, 21],
        "bulk buyer": [5, 25],
        "returner": [5, -1],
        "once": [3],
        None: [2],
    }
    rows = [
        ("class", 101, "fw", member, f"f{units}", units)
        for member in totals
        for units in totals[member]
    ]
    df = create_literal_df(
        spark,
        rows,
        f"{SLICE_SCHEMA}, member_id string, {FEATURE_COLUMN} string, unitqty bigint",
    )
    filtered_df = filter_features(df).select("member_id", "unitqty", "membercount")
    assert to_multiset(filtered_df) == to_multiset(
        [("bounds", 1, 1), ("bounds", 20, 1), ("bulk buyer", 5, 1), (None, 2, 0)]
    )


def test_slices_accept_class_alias_and_reject_unknown_levels():
    assert len(Slices().keys()) == 60
    assert Slices(("cls", "class"), (105,), ("fw",)).keys() == [("class", 105, "fw")]
    with pytest.raises(ValueError, match="unknown feature level"):
        Slices(levels=("ima",))
