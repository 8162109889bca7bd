"""Edge-case test data for a small retailer, covering all source table schemas.

All data, including card numbers and malformed text, is synthetic. Columns have low cardinality so that
keys collide, and nulls and duplicate rows are injected throughout the tables.
"""

import random
from datetime import date, timedelta

from shelfkin.sales.till import AMOUNT_COLUMNS

# CSV parsing edge cases, plus two characters that sort differently by code point than in UTF-16.
EDGE_CASE_STRINGS = [
    'a,"b"',
    " padded ",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "007",
    "\uff5e",
    "\U0001f455",
]

_FIRST_DAY = date(2016, 12, 25)
_WEEKS = [*range(201648, 201653), *range(201701, 201754), *range(201801, 201803)]
_BUSY_WEEKS = [
    201649,
    201652,
    201701,
    201702,
    201703,
    201704,
    201726,
    201727,
    201752,
    201753,
    201801,
]
_PRODUCTS = [7, 14, 21, 98, 99, 100, 101, 1001, 1002, 1003, 1004, 1005]
_STORES = [9, 10, 8800]
_DIVISIONS = [5, 120]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all source tables, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "business_units": _make_business_units(),
        "facilities": [{"fty_id_no": store} for store in (9, 9, 10, None)],
        "fiscal_calendar": [
            {
                "acctg_dt": _date_in_week(week, offset),
                "acctg_yr": week // 100,
                "acctg_wk": week % 100,
            }
            for week in _WEEKS
            for offset in range(7)
        ],
    }
    factories = [
        _merch_hierarchy,
        _item_master,
        _product_attributes,
        _product_seasons,
        _daily_receipts,
    ]
    factories += [_weekly_inventory, _pos_detail, _member_purchases, _feature_extracts]
    for factory in factories:
        non_null_columns = (
            ("feature_level", "soar_no", "season1")
            if factory is _feature_extracts
            else ()
        )
        tables[factory.__name__.lstrip("_")] = _inject_dirty_data(
            factory(rng), rng, non_null_columns
        )
    return tables


def _inject_dirty_data(
    rows: list[dict], chance: random.Random, non_null_columns: tuple[str, ...]
) -> list[dict]:
    duplicates = chance.choices(rows, k=len(rows) // 6)
    rows_with_nulls = [
        row
        | {
            chance.choice(
                [column for column in row if column not in non_null_columns]
            ): None
        }
        for row in chance.choices(rows, k=len(rows) // 3)
    ]
    dirty_rows = rows + duplicates + rows_with_nulls + rows_with_nulls[::4]
    chance.shuffle(dirty_rows)
    return dirty_rows


def _date_in_week(week: int, offset: int) -> date:
    return _FIRST_DAY + timedelta(weeks=_WEEKS.index(week), days=offset)


def _get_product_class(product: int) -> tuple[int, int, int]:
    return _DIVISIONS[product % 2], 1 + product % 3 // 2, 1 + product % 5 // 3


def _random_sku(chance: random.Random) -> int:
    return chance.choice(
        [product * 1000 + size for product in _PRODUCTS for size in (1, 18)]
        + [999, 55001]
    )


def _make_business_units() -> list[dict]:
    units = [
        (101, "KIDS APPAREL", 5, "CITY"),
        (101, "KIDS APPAREL", 5, "CITY"),
        (102, "SOFT HOME", 5, "City "),
        (105, "TOOLS", 120, "LOUNGE"),
        (106, "Home", 97, "PATIO"),
        (None, "APPAREL", None, None),
        (103, None, 79, "CONCESSIONS"),
    ]
    return [
        dict(zip(("soar_no", "soar_nm", "div_no", "div_nm"), unit, strict=True))
        for unit in units
    ]


def _merch_hierarchy(chance: random.Random) -> list[dict]:
    def make_row(sku: int, **overrides) -> dict:
        division, line, merchandise_class = _get_product_class(sku // 1000)
        upper_levels = {
            "gro_nbr": 803,
            "gro_desc": "CLOTHING",
            "ctg_nbr": 1,
            "ctg_desc": "C",
            "vbs_nbr": 2,
            "vbs_desc": "V",
        }
        lower_levels = {
            "div_nbr": division,
            "ln_nbr": line,
            "sbl_nbr": 1,
            "cls_nbr": merchandise_class,
        }
        return (
            {
                "sku_id": sku,
                "chain_ind": "S",
                "div_desc": chance.choice(["Day", "DAY "]),
            }
            | upper_levels
            | lower_levels
            | overrides
        )

    base_rows = [
        make_row(product * 1000 + size) for product in _PRODUCTS for size in (1, 18)
    ]
    edge_cases = [
        make_row(999),
        make_row(7001, cls_nbr=9),
        make_row(55001, chain_ind="K"),
        make_row(55001, gro_nbr=824),
    ]
    return [*base_rows, *edge_cases, make_row(14018, div_nbr=97)]


def _item_master(chance: random.Random) -> list[dict]:
    def make_row(product: int, **overrides) -> dict:
        hierarchy = dict(
            zip(("div_no", "ln_no", "cls_no"), _get_product_class(product), strict=True)
        )
        attributes = {
            "cls_ds": "BASE",
            "prd_ds": chance.choice(EDGE_CASE_STRINGS),
            "nat_sll_prc": 9.5,
            "itm_purg_dt": None,
        }
        return (
            {"prd_irl_no": product, "itm_no": chance.randrange(50)}
            | hierarchy
            | attributes
            | overrides
        )

    purge_date = date(2017, 3, 1)
    base_rows = [make_row(product) for product in _PRODUCTS[:-2]]
    return [
        *base_rows,
        make_row(7, itm_purg_dt=purge_date),
        make_row(_PRODUCTS[-2], itm_purg_dt=purge_date),
        make_row(21, div_no=63),
    ]


def _product_attributes(chance: random.Random) -> list[dict]:
    def make_row(product: int, **overrides) -> dict:
        hierarchy = dict(
            zip(("div_no", "ln_no", "cls_no"), _get_product_class(product), strict=True)
        )
        product_types = {
            "product_type": 'Tees, 7"\\',
            "ima_product_type": chance.choice(["Core", "Trend\n浴衣"]),
        }
        return {"prd_irl_no": str(product)} | hierarchy | product_types | overrides

    base_rows = [
        make_row(product) for product in _PRODUCTS if product not in (21, 98, 99)
    ]
    malformed_id_rows = [
        make_row(98, prd_irl_no=raw_id)
        for raw_id in ("0098", " 98 ", "98.0", "n/a", "", "9" * 30)
    ]
    invalid_rows = [
        make_row(7, product_type=""),
        make_row(21, cls_no=8),
        make_row(99, ima_product_type=None),
    ]
    return base_rows + malformed_id_rows + invalid_rows


def _product_seasons(chance: random.Random) -> list[dict]:
    base_rows = [
        (product, chance.choice(["F7", "F7", "F8", "C8"])) for product in _PRODUCTS[1:]
    ]
    edge_cases = [
        (chance.choice(_PRODUCTS[1:]), code)
        for code in ("", "f7", "S7\n", "C2", "C10", "H6", "X7", "U17")
    ]
    return [
        {"prd_irl_no": product, "div_no": 5, "itm_no": 1, "ssn_cd": code}
        for product, code in base_rows + edge_cases
    ]


def _daily_receipts(chance: random.Random) -> list[dict]:
    return [
        {
            "sku_id": _random_sku(chance),
            "locn_nbr": chance.choice(_STORES),
            "day_nbr": chance.choice(
                [
                    *(
                        _date_in_week(week, chance.choice([0, 6]))
                        for week in _BUSY_WEEKS
                    ),
                    date(1970, 1, 1),
                ]
            ),
            "rcp_un_qt": chance.choice([-1, 0, 1, 1, 2, 6]),
            "rcp_cst_dlr": chance.choice([0.0, -0.0, 12.25]),
        }
        for _ in range(400)
    ]


def _weekly_inventory(chance: random.Random) -> list[dict]:
    return [
        {
            "sku_id": _random_sku(chance),
            "locn_nbr": chance.choice(_STORES),
            "wk_nbr": chance.choice([week] * 20 + [201801, 201799]),
            "wk_end_dt": _date_in_week(week, chance.choice([6] * 8 + [7])),
            "ins_typ_cd": chance.choice("HHHHHHIOh"),
            "ins_sub_typ_cd": chance.choice([*"AAAAARDNd", ""]),
            "ttl_un_qt": chance.choice([-3, 0, 1, 2, 5]),
        }
        for week in chance.choices(_BUSY_WEEKS, k=1200)
    ]


def _pos_detail(chance: random.Random) -> list[dict]:
    def make_row() -> dict:
        week = chance.choice(_BUSY_WEEKS)
        store = chance.choice(_STORES)
        sku = _random_sku(chance)
        return {
            "wknbr": week,
            "trandt": chance.choice(
                [_date_in_week(week, chance.randrange(2))] * 9
                + [date(2017, 1, 1), date(2030, 1, 1)]
            ),
            "locnnbr": store,
            "ringinglocnnbr": store,
            "orignlfcltynbr": chance.choice(_STORES),
            "lyltycardnbr": chance.choice([900] * 6 + list(range(95, 107))),
            "trantypeind": chance.choice("SSSSSSSSSSSSRs"),
            "mrchndssoldstscd": chance.choice("RRRP"),
            "fmtsbtyp": chance.choice("AAAAAAABCDMZ"),
            "chain_ind": chance.choice("SSSSSSSSSSSK"),
            "dvsnnbr": chance.choice(_DIVISIONS * 9 + [0, 79]),
            "skuid": sku,
            "prodirlnbr": sku // 1000 or None,
            "itmnbr": chance.choice([1, 1, 2]),
            "unitqty": chance.choice([-2, 0, 1, 1, 1, 2]),
        } | {column: chance.randrange(-8, 80) / 4 for column in AMOUNT_COLUMNS}

    return [make_row() for _ in range(900)]


def _member_purchases(chance: random.Random) -> list[dict]:
    members = [*map(str, range(85, 110)), *EDGE_CASE_STRINGS, "", *["house"] * 10]
    return [
        {
            "member_id": chance.choice(members),
            "wknbr": chance.choice([201601, 201613, 201614, 201626, 201639, 201640]),
            "store": chance.choice(_STORES),
            "div_no": chance.choice([*_DIVISIONS, 5, 97]),
            "ln_no": chance.choice([1, 1, 11]),
            "cls_no": 1,
            "prodirlnbr": chance.choice(_PRODUCTS + [7] * 6),
            "product_type": chance.choice(["Tees", "Tees", "Tees1"]),
            "season": "fall",
            "season_correspondence": "aged",
            "season1": chance.choice(["fw", "fw", "fw", "ss", "basic", "FW"]),
            "unitqty": chance.choice([-1, 0, 1, 1, 1, 1, 2, 20, 21]),
            "netsellamt": 4.5,
            "assortment_id_na": "_ALL_",
        }
        | {
            f"assortment_id_{level}": chance.choice(["a", "a", "b,"])
            for level in ("prod", "line", "cls", "imaprod")
        }
        for _ in range(260)
    ]


def _feature_extracts(chance: random.Random) -> list[dict]:
    members = [*map(str, range(80, 115)), *EDGE_CASE_STRINGS, "", *["house"] * 5]
    features = [
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "A",
        "a ",
        "",
        *EDGE_CASE_STRINGS,
        *["best seller"] * 9,
    ]
    slices = [("class", 101, "fw")] * 4 + [
        ("class", 101, "ss"),
        ("class", 102, "fw"),
        ("class", 105, "basic"),
    ]
    slices += [
        ("line", 101, "fw"),
        ("line", 103, "fw"),
        ("na", 101, "fw"),
        ("prod", 102, "fw"),
        ("a/b=%", 7, ""),
    ]
    return [
        {
            "member_id": chance.choice(members),
            "product_assortment_feature": chance.choice(features),
            "unitqty": chance.choice([-1, 0, 1, 1, 1, 1, 2, 30]),
            "membercount": 1,
            "div_no": chance.choice([5, 12, 120]),
        }
        | dict(
            zip(
                ("feature_level", "soar_no", "season1"),
                chance.choice(slices),
                strict=True,
            )
        )
        for _ in range(650)
    ]
