"""Strict CSV line parsing.

Spark's CSV reader applies schemas by position, accepts unclosed quotes and parses ``NaN`` as a number. The
fallback files vary in column order and contain unclosed quotes and ``NaN``, so they are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from tracklake.functions.numbers import finite_or_null

# Possessive quantifiers keep matching linear in the length of the line.
_CELL_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells and strip their enclosing quotes. Return null if a quote is unclosed."""
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), 1
    )
    has_balanced_quotes = F.regexp_count(line, F.lit('"')) % 2 == 0
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_balanced_quotes, F.transform(quoted_cells, _unquote)
    )


def parse_numeric_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as a finite double or a plain integer that fits ``data_type``. Return null if it is invalid."""
    if isinstance(data_type, DoubleType):
        return F.when(
            cell.rlike(_DECIMAL_PATTERN), finite_or_null(cell.try_cast(data_type))
        )
    return F.when(cell.rlike(_INTEGER_PATTERN), cell.try_cast(data_type))
