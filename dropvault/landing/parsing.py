"""Parse raw CSV lines into typed rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from dropvault.functions.calendar import timestamp_ntz_literal
from dropvault.functions.csv_fields import split_fields, line_parse_error
from dropvault.model import Entity

# Filter predicates for parsed lines. Both exclude the header.
IS_VALID_LINE = "line_no > 1 AND fault IS NULL"
IS_INVALID_LINE = "line_no > 1 AND fault IS NOT NULL"


def parse_lines(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse ``line`` and add the entity's typed columns, mapping fields by position.

    Each line is validated independently. Invalid lines are kept with ``fault`` set; their typed values are undefined.
    """
    cast_exprs = [
        f"try_cast(get(_texts, {index}) AS {data_type}) AS `{name}`"
        for index, (name, data_type) in enumerate(entity.columns.items())
    ]
    split_df = lines_df.withColumns(
        {"fault": line_parse_error(entity.columns), "_texts": split_fields()}
    )
    return split_df.selectExpr("* EXCEPT (_texts)", *cast_exprs)


def to_landing_rows(
    parsed_df: DataFrame, entity: Entity, load_dts: datetime
) -> DataFrame:
    """Convert valid lines to landing table rows, adding the load metadata columns."""
    metadata_cols = {
        "load_dts": timestamp_ntz_literal(load_dts),
        "record_source": concat(lit(f"{entity.record_source}:"), "load_id"),
        "source_file": col("file_name"),
        "source_row": expr("line_no - 1"),
    }
    return (
        parsed_df.where(IS_VALID_LINE)
        .withColumns(metadata_cols)
        .selectExpr(*(f"`{name}`" for name in entity.landing_columns))
    )


def explain_parse_errors(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines, splitting ``fault`` into a ``reason`` and, for type errors, a ``column_name``."""
    return parsed_df.where(IS_INVALID_LINE).selectExpr(
        "* EXCEPT (fault)",
        "split_part(fault, ':', 1) AS reason",
        "get(split(fault, ':'), 1) AS column_name",
    )
