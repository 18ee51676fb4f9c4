"""Strict parsing of JSON payloads and CSV lines."""

from collections.abc import Iterator, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pulselake.functions.text import sql_string_literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Randomly generated so that producers cannot spoof it in a payload.
_NUMBER_MARKER = f"m{uuid4().hex[:15]}"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_JSON_NUMBER = rf'\G((?:[^"\d-]++|{_JSON_STRING})*+)([-\d][-+.eE\d]*+)'
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def _let(name: str, value_sql: str, body_sql: str) -> str:
    """Build SQL that evaluates `value_sql` once and binds it to `name` in `body_sql`."""
    return f"transform(array({value_sql}), {name} -> {body_sql})[0]"


def _parse_single_object_sql(json_sql: str, schema_ddl: str) -> str:
    """Build SQL that parses exactly one JSON object, as the first of two array elements whose second is a sentinel.

    On its own, `from_json` stops after the first object and ignores trailing content, such as a concatenated message.
    """
    wrapped_sql = f"""concat('{{"{_NUMBER_MARKER}":[', {json_sql}, ',{{"{_NUMBER_MARKER}":true}}]}}')"""
    elements_sql = f"from_json({wrapped_sql}, '{_NUMBER_MARKER} array<struct<{schema_ddl}, {_NUMBER_MARKER} boolean>>', {_STRICT_JSON_OPTIONS}).{_NUMBER_MARKER}"
    return _let(
        "both",
        elements_sql,
        f"if(size(both) = 2 AND get(both, 1).{_NUMBER_MARKER}, get(both, 0), NULL)",
    )


def _iter_string_fields(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_fields(field.dataType)
        elif isinstance(field.dataType, StringType):
            yield field.name


def _rebuild_struct_sql(
    schema: StructType, parsed_sql: str, marked_sql: str | None
) -> str:
    """Build SQL that rebuilds a struct, taking string fields from `marked_sql` (minus number markers) if given."""
    struct_args = []
    for field in schema:
        field_sql = f"{parsed_sql}.`{field.name}`"
        marked_field_sql = f"{marked_sql}.`{field.name}`"
        if marked_sql and isinstance(field.dataType, StructType):
            field_sql = _rebuild_struct_sql(field.dataType, field_sql, marked_field_sql)
        elif marked_sql and isinstance(field.dataType, StringType):
            field_sql = f"""regexp_replace({marked_field_sql}, '"?<{_NUMBER_MARKER}|{_NUMBER_MARKER}>"?', '')"""
        struct_args.append(f"'{field.name}', {field_sql}")
    return f"if({parsed_sql} IS NULL, NULL, named_struct({', '.join(struct_args)}))"


def parse_json_object(column: str, schema_ddl: str) -> Column:
    """Parse a string column into a struct matching `schema_ddl`; null unless it holds exactly one JSON object.

    A missing or mistyped field becomes null without affecting other fields. A non-string value in a string field is
    returned as JSON text. The parser would reformat numbers in that text (`1.50` to `1.5`), so these rare payloads
    are parsed a second time with their numbers quoted.
    """
    schema = StructType.fromDDL(schema_ddl)
    json_sql = f"`{column}`"
    result_sql = _rebuild_struct_sql(schema, "parsed", None)
    if string_fields_pattern := "|".join(_iter_string_fields(schema)):
        non_string_pattern = sql_string_literal(
            rf'"(?:{string_fields_pattern})"\s*:\s*[-\d\[{{]'
        )
        quoted_numbers_sql = f"""regexp_replace({json_sql}, {sql_string_literal(_NEXT_JSON_NUMBER)}, '$1"<{_NUMBER_MARKER}$2{_NUMBER_MARKER}>"')"""
        reparsed_sql = _let(
            "marked",
            f"from_json({quoted_numbers_sql}, '{schema_ddl}')",
            _rebuild_struct_sql(schema, "parsed", "marked"),
        )
        result_sql = f"if(parsed IS NOT NULL AND {json_sql} RLIKE {non_string_pattern}, {reparsed_sql}, {result_sql})"
    return F.expr(
        _let("parsed", _parse_single_object_sql(json_sql, schema_ddl), result_sql)
    )


def parse_csv_fields(column: str, field_names: Sequence[str]) -> Column:
    """Parse the leading fields of a CSV line into a struct of strings named `field_names`, ignoring extra fields.

    Fields may be double-quoted, with embedded quotes escaped by doubling. Empty or missing fields become null.
    """
    line_sql = f"`{column}`"
    raw_fields_sql = (
        f"regexp_extract_all({line_sql} || ',', {sql_string_literal(_CSV_FIELD)}, 1)"
    )
    unquote_sql = """if(field LIKE '"%"', replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    split_sql = f"split({line_sql}, ',', {len(field_names) + 1})"
    fields_sql = f"""if(contains({line_sql}, '"'), transform({raw_fields_sql}, field -> {unquote_sql}), {split_sql})"""
    struct_args = ", ".join(
        f"'{name}', if(get(own, {index}) = '', NULL, get(own, {index}))"
        for index, name in enumerate(field_names)
    )
    return F.expr(_let("own", fields_sql, f"named_struct({struct_args})"))
