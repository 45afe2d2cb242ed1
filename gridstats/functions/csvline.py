"""Column expressions that read one raw provider CSV line.

A data line has eleven comma-separated fields in the order of
:data:`gridstats.schema.READINGS`; fields holding commas are double-quoted,
with ``""`` standing for a quote inside them. Everything here is a built-in
Spark expression (regular expressions and string functions), so parsing runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import ColumnOrName, col

N_FIELDS = 11

# One CSV field: a quoted field with "" escapes, or an unquoted field that does
# not start with a quote and holds no comma (it may be empty). The repeats are
# possessive, so a field of any length is matched without recursion.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED = r'(?:[^,"][^,]*+)?'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
#: A line of exactly eleven fields.
ELEVEN_FIELDS = f"^{_FIELD}(?:,{_FIELD}){{{N_FIELDS - 1}}}$"
_EACH_FIELD = "^" + ",".join([f"({_FIELD})"] * N_FIELDS) + "$"

#: The two accepted time forms: 'yyyy-MM-dd HH:mm:ss' and 'yyyy-MM-ddTHH:mm:ss.SSSZ'.
TIME_PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$"
TIME_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d\.\d{3}Z$"

#: A measure is empty, 'n/a' or a plain decimal number.
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
MISSING_MEASURES = ("", "n/a")

#: Byte-order mark that may precede the first line of a file.
BOM = "\ufeff"


def trimmed(line: ColumnOrName) -> Column:
    """The line without trailing carriage returns and spaces."""
    return F.regexp_replace(col(line), r"[\r ]+$", "")


def without_bom(line: ColumnOrName) -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(col(line), f"^{BOM}", "")


def is_skipped(clean: ColumnOrName) -> Column:
    """True for lines that carry no reading: empty lines and headers.

    A header is any line whose first character, after a byte-order mark, is
    not a digit. ``clean`` is the trimmed line.
    """
    body = without_bom(clean)
    return (F.length(body) == 0) | ~body.rlike(r"^\d")


def has_eleven_fields(clean: ColumnOrName) -> Column:
    """True when the line splits into exactly eleven CSV fields and its quotes are balanced."""
    body = without_bom(clean)
    quotes = F.length(body) - F.length(F.replace(body, F.lit('"'), F.lit("")))
    return body.rlike(ELEVEN_FIELDS) & (quotes % 2 == 0)


def csv_fields(clean: ColumnOrName) -> Column:
    """The raw fields of a line of eleven, as an array; :func:`field` reads one of them.

    Lines without quotes are simply split at their commas. Only built-in
    expressions are involved, so this stays in generated code.
    """
    body = without_bom(clean)
    quoted = F.array(*[F.regexp_extract(body, _EACH_FIELD, i + 1) for i in range(N_FIELDS)])
    return F.when(body.contains('"'), quoted).otherwise(F.split(body, ","))


def field(fields: ColumnOrName, i: int) -> Column:
    """Field ``i`` (0-based) of :func:`csv_fields`, unquoted, with ``""`` unescaped."""
    return unquote(F.get(col(fields), F.lit(i)))


def unquote(value: Column) -> Column:
    """Remove the surrounding quotes of a quoted field."""
    quoted = value.startswith('"') & value.endswith('"') & (F.length(value) >= 2)
    inner = F.substring(value, F.lit(2), F.length(value) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(value)


def parse_time(text: ColumnOrName) -> Column:
    """UTC wall-clock timestamp of a time field in either accepted form; NULL otherwise."""
    t = col(text)
    plain = t.rlike(TIME_PLAIN)
    iso = t.rlike(TIME_ISO)
    seconds = F.when(iso, F.concat(F.substring(t, 18, 2), F.lit("."), F.substring(t, 21, 3))).otherwise(
        F.substring(t, 18, 2)
    )
    made = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        F.substring(t, 12, 2).cast("int"),
        F.substring(t, 15, 2).cast("int"),
        seconds.cast("decimal(16,6)"),
    )
    return F.when(plain | iso, made)


def measure_ok(text: ColumnOrName) -> Column:
    """True when a measure field is empty, 'n/a' or a decimal number."""
    t = col(text)
    return t.isin(*MISSING_MEASURES) | t.rlike(DECIMAL)


def measure_value(text: ColumnOrName) -> Column:
    """The measure as a double; NULL for empty, 'n/a' or unreadable text."""
    t = col(text)
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def flag_ok(text: ColumnOrName) -> Column:
    """True when the estimated flag reads 'true' or 'false' in any case."""
    return F.lower(col(text)).isin("true", "false")


def flag_value(text: ColumnOrName) -> Column:
    """The estimated flag as a boolean; NULL when unreadable."""
    low = F.lower(col(text))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def empty_to_null(text: ColumnOrName) -> Column:
    """NULL for an empty text field."""
    t = col(text)
    return F.when(F.length(t) > 0, t)
