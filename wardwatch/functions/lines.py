"""Column expressions for splitting raw text lines into fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the ideographic space has the highest code point among them.
_WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

# Matches one CSV field and its trailing comma, anchored to the previous match. Possessive quantifiers prevent backtracking.
_CSV_FIELD = r'\G("(?:[^"]++|"")*+"|[^,"][^,]*+|),'


def split_plain_fields(line: Column, num_fields: int) -> Column:
    """Trim the line and split it on commas into ``num_fields`` fields plus the remainder, treating quotes as literals."""
    return F.split(F.btrim(line, F.lit(_WHITE_SPACE)), ",", num_fields + 1)


def split_csv_fields(line: Column) -> Column:
    """Split a CSV record into fields, preserving quotes and stopping before the first field with malformed quoting.

    Spark's CSV reader silently repairs malformed quoting, which would let corrupt records through.
    """
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_csv_fields`, returning null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )
