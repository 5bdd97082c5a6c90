"""Split a CSV line into fields.

`from_csv` requires the same column order for all rows and silently repairs stray quotes. Use these
expressions when the column order varies by file and quoting errors must be reported.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNQUOTED_CONTENT = r'[^",]*+'
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_CONTENT_AND_COMMA = f'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?+,'


def split_fields(line: Column) -> Column:
    """Split `line` into fields to read with `get_field`; return null if quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CONTENT_AND_COMMA), 1
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def get_field(fields: Column, index: Column) -> Column:
    """Return the field at zero-based `index` with quotes unescaped, or null if it is missing."""
    return F.replace(F.get(fields, index), F.lit('""'), F.lit('"'))
