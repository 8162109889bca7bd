"""Column expressions for composite and derived keys."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    create_map,
    left,
    length,
    lit,
    size,
    sort_array,
    try_element_at,
    when,
)


def concat_key(separator: str, *parts: Column | str) -> Column:
    """Concatenate the parts as strings. Unlike ``concat_ws``, return null if any part is null."""
    exprs = [expr for part in parts for expr in (lit(separator), _cast_to_string(part))]
    return concat(*exprs[1:])


def class_key(division: str, line: str, merchandise_class: str) -> Column:
    """Build the fully qualified key of a merchandise class, such as ``12_4_9``."""
    return concat_key("_", division, line, merchandise_class)


def line_key(division: str, line: str) -> Column:
    """Build the fully qualified key of a merchandise line, such as ``12_4``."""
    return concat_key("_", division, line)


def product_key(division: str, product: str, season_code: str) -> Column:
    """Build the key that identifies a product within an assortment, such as ``12-8367700-F7``."""
    return concat_key("-", division, product, season_code)


def sku_to_product_number(sku: str) -> Column:
    """Extract the product number as a string by dropping the last three digits of the SKU number."""
    return left(_cast_to_string(sku), length(_cast_to_string(sku)) - 3)


def concat_sorted_distinct(column: Column | str) -> Column:
    """Aggregate distinct values into a comma-separated string in code-point order, or null if there are none."""
    distinct_values = collect_set(column)
    return when(size(distinct_values) > 0, array_join(sort_array(distinct_values), ","))


def translate(column: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the column's value in a small mapping, returning null for missing keys."""
    return try_element_at(
        create_map(*(lit(text) for pair in mapping.items() for text in pair)), column
    )


def is_non_empty(column_name: str) -> Column:
    """Return a predicate that is true where the column is neither null nor empty."""
    return col(column_name).isNotNull() & (col(column_name) != "")


def _cast_to_string(column: Column | str) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("string")
