"""Parsers for the two text formats: `x,y` point lines and single-integer item lines.

Casts alone are too lenient (they accept `1.5d`, `nan` and hexadecimal floats), so each line is first
validated with a regex. Possessive quantifiers keep matching time linear on very long lines.
"""

from pyspark.sql import DataFrame

from outskirts.functions.geometry import is_valid_point
from outskirts.functions.sql import with_columns

_DECIMAL_PATTERN = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"
_POINT_PATTERN = rf"\A{_DECIMAL_PATTERN},{_DECIMAL_PATTERN}\z"
_TWO_FIELDS_PATTERN = r"\A[^,]*+,[^,]*+\z"
_BLANK_PATTERN = r"\A\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"


class MalformedLineError(ValueError):
    """Raised when a line cannot be parsed in strict mode."""


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse the `line` column and add `status`, `x` and `y`.

    `status` is the first match among 'blank', 'fields' (not exactly one comma), 'number' (a field
    is not an ASCII decimal number), 'range' (a magnitude above 1e9) and 'ok'. Coordinates are
    null unless the status is 'ok'.
    """
    parsed_df = with_columns(
        with_columns(lines, _numeric=f"line RLIKE r'{_POINT_PATTERN}'"),
        x="if(_numeric, try_cast(substring_index(line, ',', 1) AS double), NULL)",
        y="if(_numeric, try_cast(substring_index(line, ',', -1) AS double), NULL)",
    )
    return with_columns(
        parsed_df,
        status=f"""CASE WHEN {is_valid_point()} THEN 'ok'
                        WHEN _numeric THEN 'range'
                        WHEN line IS NULL OR line RLIKE r'{_BLANK_PATTERN}' THEN 'blank'
                        WHEN line RLIKE r'{_TWO_FIELDS_PATTERN}' THEN 'number'
                        ELSE 'fields' END""",
        x=f"if({is_valid_point()}, x, NULL)",
        y=f"if({is_valid_point()}, y, NULL)",
    ).drop("_numeric")


def parse_items(lines: DataFrame) -> DataFrame:
    """Parse the `line` column as a signed 64-bit decimal integer and add it as `item` (null if invalid)."""
    return with_columns(
        lines,
        item=f"if(line RLIKE r'{_INTEGER_PATTERN}', try_cast(line AS bigint), NULL)",
    )
