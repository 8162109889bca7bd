"""Source tables and their declared schemas. Reads never rely on schema inference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Either a directory containing NAME.parquet for every table, or a mapping from table name to path.
TableLocations = str | Mapping[str, str]

SCHEMAS = {
    "business_units": "soar_no bigint, soar_nm string, div_no bigint, div_nm string",
    "fiscal_calendar": "acctg_dt date, acctg_yr int, acctg_wk int",
    "facilities": "fty_id_no bigint",
    "merch_hierarchy": """
        sku_id bigint, chain_ind string, gro_nbr bigint, gro_desc string, ctg_nbr bigint, ctg_desc string,
        vbs_nbr bigint, vbs_desc string, div_nbr bigint, div_desc string, ln_nbr bigint, sbl_nbr bigint,
        cls_nbr bigint
    """,
    "item_master": """
        prd_irl_no bigint, div_no bigint, itm_no bigint, ln_no bigint, cls_no bigint, cls_ds string,
        prd_ds string, nat_sll_prc double, itm_purg_dt date
    """,
    "product_attributes": """
        prd_irl_no string, div_no bigint, ln_no bigint, cls_no bigint, product_type string,
        ima_product_type string
    """,
    "product_seasons": "prd_irl_no bigint, div_no bigint, itm_no bigint, ssn_cd string",
    "daily_receipts": "sku_id bigint, locn_nbr bigint, day_nbr date, rcp_un_qt bigint, rcp_cst_dlr double",
    "weekly_inventory": """
        sku_id bigint, locn_nbr bigint, wk_nbr int, wk_end_dt date, ins_typ_cd string,
        ins_sub_typ_cd string, ttl_un_qt bigint
    """,
    "pos_detail": """
        wknbr int, trandt date, locnnbr bigint, ringinglocnnbr bigint, orignlfcltynbr bigint,
        lyltycardnbr bigint, trantypeind string, mrchndssoldstscd string, fmtsbtyp string,
        chain_ind string, dvsnnbr bigint, skuid bigint, prodirlnbr bigint, itmnbr bigint, unitqty bigint,
        netsellamt double, lineitmgrosssoldamt double, slsmrgnamt double, earnamt double, burnamt double
    """,
    "member_purchases": """
        member_id string, wknbr int, store bigint, div_no bigint, ln_no bigint, cls_no bigint,
        prodirlnbr bigint, product_type string, season string, season_correspondence string,
        season1 string, unitqty bigint, netsellamt double, assortment_id_prod string,
        assortment_id_line string, assortment_id_cls string, assortment_id_imaprod string,
        assortment_id_na string
    """,
    "feature_extracts": """
        member_id string, product_assortment_feature string, unitqty bigint, membercount bigint,
        div_no bigint, feature_level string, soar_no bigint, season1 string
    """,
}


def get_table_location(tables: TableLocations, name: str) -> str:
    """Return the path of the named table."""
    return tables[name] if isinstance(tables, Mapping) else f"{tables}/{name}.parquet"


def resolve_table_locations(folder: str, **overrides: str) -> dict[str, str]:
    """Map each table to its default path under ``folder``, unless it has a path in ``overrides``."""
    if unknown_tables := sorted(overrides.keys() - SCHEMAS.keys()):
        raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
    return {name: get_table_location(folder, name) for name in SCHEMAS} | overrides


def read_table(spark: SparkSession, tables: TableLocations, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_location(tables, name))


def check_schema(spark: SparkSession, tables: TableLocations, name: str) -> None:
    """Raise if a declared column is missing from the table or has a different type.

    Reading with an explicit schema would silently fill missing columns with nulls.
    """
    actual_types = {
        column.lower(): dtype
        for column, dtype in spark.read.parquet(get_table_location(tables, name)).dtypes
    }
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise ValueError(f"{name} does not fit its schema: {'; '.join(mismatches)}")
