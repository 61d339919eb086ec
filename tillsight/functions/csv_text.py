"""Splitting and typing comma-separated text with built-in expressions.

Records end in LF or CRLF. A field that starts with a quote may hold commas, line breaks and doubled
quotes. Backslashes, and quotes anywhere else, are ordinary characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import quote_identifier

UTF8, LATIN1 = "UTF-8", "ISO-8859-1"
BOM = b"\xef\xbb\xbf"

# Whole fields that spreadsheets and data tools write for a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Each of these types can hold every value of the ones before it.
INFERRED_TYPES = ("long", "double", "string")

# The quantifiers are possessive, so long fields cost neither backtracking nor stack.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
# A closed quoted field, or a quote in the middle of a field.
_CLOSED_OR_LITERAL_QUOTE_PATTERN = rf'(?<![^,\n]){_QUOTED_FIELD_PATTERN}|(?<=[^,\n])"'
_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}(?=,)|[^,]*+),"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_WHOLE_NUMBER_PATTERN = r"\A *+([+-]?\d++)(?:\.0*+)? *+\z"
_EXPONENT_PATTERN = r"[eE][+-]?\d++"
_SMALL_EXPONENT_PATTERN = r"[eE][+-]?0*\d{1,3} *\z"
_DECIMAL_PATTERN = rf"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:{_EXPONENT_PATTERN})? *+\z"


def split_records(text: Column) -> Column:
    """The records of a whole file, without their line ends and without empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def header_record(text: Column) -> Column:
    """The first of ``split_records``; null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD_PATTERN))


def first_record(text: Column) -> Column:
    """The start of a text up to and including its first line end outside quotes; empty if there is none."""
    return F.regexp_extract(
        text, rf'\A(?:[^"\n]++|{_CLOSED_OR_LITERAL_QUOTE_PATTERN})*+\n', 0
    )


def ends_in_quotes(text: Column) -> Column:
    """Whether a text that starts between records opens a quoted field and does not close it."""
    return ~text.rlike(rf'\A(?:[^"]++|{_CLOSED_OR_LITERAL_QUOTE_PATTERN})*+\z')


def closes_quotes(text: Column) -> Column:
    """Whether a text that starts inside a quoted field closes that field."""
    return F.concat(F.lit('"'), text).rlike(rf"\A{_QUOTED_FIELD_PATTERN}")


def split_fields(record: Column) -> Column:
    """The fields of one record, with their quoting removed."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",", -1)
    )


def parse_header_names(record: Column) -> Column:
    """The names in a header record, trimmed of white space; none if the record is null."""
    names = F.transform(
        split_fields(record),
        lambda name: F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""),
    )
    return F.coalesce(names, F.array())


def snake_case_name(name: Column) -> Column:
    """``State/Province`` as ``state_province``."""
    return F.lower(F.btrim(F.regexp_replace(name, r"(?U)[\W_]+", "_"), F.lit("_")))


def cast_field(name: str, data_type: str) -> Column:
    """The fields in the text column ``name``, as ``data_type``.

    Missing markers and unreadable numbers give null. A whole number may be written ``3.0``, but ``3.5`` is
    not one. Text is never trimmed.
    """
    field = quote_identifier(name)
    if data_type == "double":
        return F.expr(
            f"try_cast(if({field} rlike r'{_DECIMAL_PATTERN}', {field}, null) as double)"
        )
    if data_type in ("long", "bigint", "int"):
        # Never by way of a double, which cannot hold every large id.
        plain = f"if({field} rlike r'{_SMALL_EXPONENT_PATTERN}', string(try_cast({field} as decimal(38, 18))), {field})"
        return F.expr(
            f"try_cast(regexp_extract({plain}, r'{_WHOLE_NUMBER_PATTERN}') as {data_type})"
        )
    return F.expr(
        f"try_cast(if({field} in {MISSING_MARKERS}, null, {field}) as {data_type})"
    )


def infer_type_rank(field: Column) -> Column:
    """The index in ``INFERRED_TYPES`` of the narrowest type for a field. A gap rules out ``long``."""
    is_long = field.rlike(_INTEGER_PATTERN) & field.try_cast("bigint").isNotNull()
    is_double = (
        field.isNull() | field.isin(*MISSING_MARKERS) | field.rlike(_DECIMAL_PATTERN)
    )
    return F.when(is_long, 0).when(is_double, 1).otherwise(2)


def _unquote(field: Column) -> Column:
    inner = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), inner).otherwise(field)
