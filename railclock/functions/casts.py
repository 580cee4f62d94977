"""Safe casts for raw values: invalid input returns null instead of raising an error.

Each cast validates the input format first, because Spark's built-in casts accept values
that are not valid in a feed, such as ``2026`` for a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
NUMBER_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})? *\z"
DATE_PATTERN = r"^(?!0000)\d{8}\z"
ISO_PATTERN = (
    r"^ *(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)(?:[T ](?<hour>\d\d)"
    r"(?::?(?<minute>\d\d)(?::?(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r" ?(?<offset>Z|[+-]\d\d(?::?\d\d)?)?)? *\z"
)
ISO_REPLACEMENT = "$1-$3-$4T$5:$6:$7.$8|$9"
FULL_ISO_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"

# The first second of year 1 and the last second of year 9999, in Unix epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def to_integer(text: str) -> Column:
    """Parse a 32-bit integer, allowing an optional sign and surrounding spaces."""
    return expr(f"if({text} RLIKE r'{INTEGER_PATTERN}', try_cast({text} AS int), NULL)")


def to_coordinate(text: str) -> Column:
    """Parse degrees, rounded to six decimal places; null if the magnitude is 1000 or more."""
    return expr(
        f"if({text} RLIKE r'{NUMBER_PATTERN}', try_cast({text} AS decimal(9, 6)), NULL)"
    )


def to_service_date(text: str) -> Column:
    """Parse a valid calendar date from exactly eight digits, ``YYYYMMDD``.

    This runs on every history row, and arithmetic is several times faster than a date parser.
    An eight-byte value of at least ten million must be eight digits, so it skips the regex check.
    """
    date_int = f"if(octet_length({text}) = 8, try_cast({text} AS int), NULL)"
    year = f"int({date_int} div 10000)"
    month = f"int({date_int} div 100 % 100)"
    day = f"{date_int} % 100"
    return expr(f"""
        CASE
            WHEN {date_int} IS NULL OR ({date_int} < 10000000 AND {text} NOT RLIKE r'{DATE_PATTERN}')
            THEN NULL
            WHEN {month} = 0 OR {month} > 12 OR {day} = 0 THEN NULL
            WHEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
            THEN make_date({year}, {month}, {day})
        END
    """)


def iso_to_instant(text: str) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset.

    Basic format, decimal commas and partial times are first normalized to the full extended format.
    """
    extended = f"regexp_replace({text}, r'{ISO_PATTERN}', '{ISO_REPLACEMENT}')"
    zero_filled = f"regexp_replace({extended}, '(?<=[T:.])(?![0-9])', '00')"
    with_offset = f"replace(regexp_replace({zero_filled}, '[|]$', 'Z'), '|')"
    return expr(f"""
        CASE
            WHEN {text} RLIKE r'{FULL_ISO_PATTERN}' THEN try_cast({text} AS timestamp)
            WHEN {text} RLIKE r'{ISO_PATTERN}' THEN try_cast({with_offset} AS timestamp)
        END
    """)


def epoch_to_timestamp(seconds: str) -> Column:
    """Convert Unix epoch seconds to a timestamp; null outside the years 1 to 9999."""
    in_range = f"{seconds} >= {MIN_EPOCH_SECONDS} AND {seconds} <= {MAX_EPOCH_SECONDS}"
    return expr(f"if({in_range}, timestamp_seconds({seconds}), NULL)")
