"""Column expressions over infobox values held as ``VARIANT``.

A scraped infobox value is a JSON string, list, number, boolean, object or
JSON null.  These helpers give each value the forms the jobs need without
leaving the JVM: its kind, its text, its list items and a list-of-strings
view used for credit columns.

Each helper is written once as SQL expression text over a value reference
and is built with a single ``F.expr`` call, which keeps plan construction
cheap when many fields are extracted.  A reference is SQL text (a column
name, ``rec['Budget']``, a lambda variable) -- see :func:`map_value` -- or a
plain column name given as a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def map_value(map_ref: str, key: str) -> str:
    """SQL text for the value of ``key`` in the map ``map_ref`` (null when absent)."""
    return f"{map_ref}[{sql_string(key)}]"


def _ref(v) -> str:
    if isinstance(v, str):
        return v
    return quoted(v._jc.toString())


def element_text_sql(x: str) -> str:
    """A list element as text: strings decoded, anything else as compact JSON."""
    return f"CASE WHEN schema_of_variant({x}) = 'STRING' THEN CAST({x} AS STRING) ELSE to_json({x}) END"


def value_kind_sql(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN schema_of_variant({v}) = 'STRING' THEN 'string' "
        f"WHEN schema_of_variant({v}) LIKE 'ARRAY%' THEN 'list' "
        f"WHEN schema_of_variant({v}) LIKE 'OBJECT%' THEN 'object' "
        f"WHEN schema_of_variant({v}) = 'BOOLEAN' THEN 'bool' "
        f"WHEN schema_of_variant({v}) = 'VOID' THEN 'null' "
        "ELSE 'number' END"
    )


def scalar_text_sql(v: str) -> str:
    integral = (
        f"(schema_of_variant({v}) IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') "
        f"OR schema_of_variant({v}) RLIKE {sql_string(r'^DECIMAL\(\d+,0\)$')})"
    )
    return f"CASE WHEN schema_of_variant({v}) = 'STRING' OR {integral} THEN CAST({v} AS STRING) END"


def list_items_sql(v: str) -> str:
    return (
        f"CASE WHEN schema_of_variant({v}) LIKE 'ARRAY%' "
        f"THEN transform(try_cast({v} AS ARRAY<VARIANT>), x -> {element_text_sql('x')}) END"
    )


def value_text_sql(v: str) -> str:
    return (
        f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN CAST({v} AS STRING) "
        f"WHEN schema_of_variant({v}) LIKE 'ARRAY%' "
        f"AND forall(try_cast({v} AS ARRAY<VARIANT>), x -> schema_of_variant(x) = 'STRING') "
        f"THEN array_join(try_cast({v} AS ARRAY<STRING>), ' ') END"
    )


def as_string_list_sql(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL OR schema_of_variant({v}) = 'VOID' THEN CAST(NULL AS ARRAY<STRING>) "
        f"WHEN schema_of_variant({v}) LIKE 'ARRAY%' "
        f"THEN transform(try_cast({v} AS ARRAY<VARIANT>), x -> {element_text_sql('x')}) "
        f"ELSE array({element_text_sql(v)}) END"
    )


def is_present_value_sql(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT is_variant_null({v}))"


def value_kind(v) -> Column:
    """'string', 'list', 'number', 'bool', 'object' or 'null' (JSON null)."""
    return F.expr(value_kind_sql(_ref(v)))


def scalar_text(v) -> Column:
    """The decoded string of a string, the digits of an integral number, else null."""
    return F.expr(scalar_text_sql(_ref(v)))


def list_items(v) -> Column:
    """For a list, its elements in order (strings decoded, others as JSON); else null."""
    return F.expr(list_items_sql(_ref(v)))


def value_text(v) -> Column:
    """One text form per value: a string as is, a list of strings joined by
    single spaces ('' for an empty list); anything else, including a list
    holding a non-string, is null."""
    return F.expr(value_text_sql(_ref(v)))


def as_string_list(v) -> Column:
    """A value as ``array<string>``: a list keeps its elements in order
    (non-strings as JSON text), any other non-null value becomes a
    one-element list; JSON null and a missing value give null."""
    return F.expr(as_string_list_sql(_ref(v)))


def is_present_value(v) -> Column:
    """True when a key is present with a non-null (not JSON null) value."""
    return F.expr(is_present_value_sql(_ref(v)))


def element_text(v) -> Column:
    return F.expr(element_text_sql(_ref(v)))
