"""Parse numbers and dates from raw strings.

Each parser takes a column name or SQL expression and returns null for invalid input. Input is validated with a
regex before every cast, because Spark's casts accept more than the export formats allow ('1d', 'NaN', '2024-5').
Dates are parsed as timezone-naive timestamps, so a time in a daylight-saving gap is preserved as written.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring, to_date, translate, trunc

_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
_FORM_DATE_PATTERN = (
    r"\A\d\d?/\d\d?/(?!0000)\d{4} (?:0?[1-9]|1[0-2]):\d\d?:\d\d? [AaPp][Mm]\z"
)


def readable_number(text: str) -> Column:
    """Parse a finite decimal as a double, allowing a sign, fraction, exponent and surrounding spaces."""
    value = f"try_cast({text} AS double)"
    return expr(
        f"if({text} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('infinity'), {value}, NULL)"
    )


def truncated_number(text: str) -> Column:
    """Parse a number and truncate it toward zero to an int, returning null on 32-bit overflow."""
    value = f"try_cast({text} AS double)"
    return expr(
        f"if({text} RLIKE r'{_NUMBER_PATTERN}', try_cast({value} AS int), NULL)"
    )


def parse_digits(text: str, max_digits: int) -> Column:
    """Parse a string consisting only of 1 to `max_digits` ASCII digits as a bigint."""
    return expr(
        rf"if({text} RLIKE r'\A\d{{1,{max_digits}}}\z', try_cast({text} AS bigint), NULL)"
    )


def iso_date(text: str) -> Column:
    """Parse a crash date: yyyy-MM-dd, optionally followed by T or a space and HH:mm:ss with up to six decimals."""
    return expr(
        f"if({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"
    )


def parse_form_date_sql(text: str) -> str:
    """Return the `parse_form_date` expression as a SQL string, for use inside lambda expressions."""
    year = f"right(substring_index({text}, ' ', 1), 4)"
    month_and_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    time = f"replace(' ' || substring_index(substring_index({text}, ' ', 2), ' ', -1), ' 12:', ' 0:')"
    am_timestamp = (
        f"try_cast({year} || '-' || {month_and_day} || {time} AS timestamp_ntz)"
    )
    pm_offset = f"if(substring({text}, -2, 1) IN ('P', 'p'), INTERVAL 12 HOURS, INTERVAL 0 HOURS)"
    return (
        f"if({text} RLIKE r'{_FORM_DATE_PATTERN}', {am_timestamp} + {pm_offset}, NULL)"
    )


def parse_form_date(text: str) -> Column:
    """Parse a person-form date such as '02/10/2024 05:30:00 PM'. Case is ignored and zero padding is optional."""
    return expr(parse_form_date_sql(text))


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; `lit` would interpret a datetime in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def to_epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since the epoch; `timestampdiff` would apply the session time zone."""
    seconds = (timestamp - timestamp_ntz_literal(date(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as yyyy-MM-ddTHH:mm:ss; `date_format` would apply the session time zone."""
    return translate(substring(timestamp.cast("string"), 1, 19), " ", "T")
