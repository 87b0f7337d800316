"""Line-level diagnostics that help the data provider fix delivered files.

``lines_df`` has the columns ``file_name``, ``line_no``, ``load_id``, ``entity`` and ``line``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    btrim,
    coalesce,
    col,
    count_if,
    equal_null,
    lit,
    lower,
    posexplode,
    split,
    struct,
    when,
)

from dropvault.functions.csv_fields import line_parse_error
from dropvault.functions.text import comparison_struct
from dropvault.landing.parsing import IS_VALID_LINE, explain_parse_errors, parse_lines
from dropvault.model import Entity, Model
from dropvault.operators.history import get_last_rows


def find_rejected_lines(lines_df: DataFrame, model: Model) -> DataFrame:
    """Return data lines that would fail their delivery, with a ``reason`` and, for type errors, a ``column_name``.

    All entities are validated in a single scan, each against its own declared schema.
    """
    parse_error = _case_by_entity(
        model, lambda entity: line_parse_error(entity.columns)
    )
    return explain_parse_errors(
        lines_df.select(
            "file_name", "line_no", "entity", "line", parse_error.alias("fault")
        )
    )


def detect_header_drift(lines_df: DataFrame, model: Model) -> DataFrame:
    """Return the positions where a file's header differs from the declared schema, with its ``data_lines`` count.

    Fields are read by position, so swapping two columns of the same type would otherwise go undetected.
    """
    expected_names = _case_by_entity(
        model, lambda entity: split(lit(",".join(entity.columns)), ",")
    )
    name_pairs = arrays_zip(
        expected_names.alias("expected_name"), split("line", ",").alias("found_name")
    )
    mismatches_df = (
        lines_df.where((col("line_no") == 1) & expected_names.isNotNull())
        .select("file_name", posexplode(name_pairs).alias("index", "names"))
        .select("file_name", (col("index") + 1).alias("position"), "names.*")
        .where(~equal_null("expected_name", lower(btrim("found_name", lit(' "')))))
    )
    line_counts_df = lines_df.groupBy("file_name").agg(
        count_if(col("line_no") > 1).alias("data_lines")
    )
    return mismatches_df.join(line_counts_df, "file_name")


def classify_changes(
    lines_df: DataFrame, entity: Entity, old_load_id: str, new_load_id: str
) -> DataFrame:
    """Return the keys whose raw line differs between two loads, each with its ``change_kind``.

    The kind is 'attributes' if the satellite would get a new version, else the hub of the first changed reference,
    else 'noise': a formatting difference, such as 7.50 vs. 7.5, that casting and hashing remove.
    """

    def get_latest_lines(load_id: str, side: str) -> DataFrame:
        parsed_df = parse_lines(lines_df.where(col("load_id") == load_id), entity)
        latest_df = get_last_rows(
            parsed_df.where(IS_VALID_LINE), entity.key, ["file_name", "line_no"]
        )
        comparison_cols = [
            comparison_struct(entity.typed(columns)).alias(kind)
            for kind, columns in columns_by_kind.items()
        ]
        return latest_df.select(
            *entity.key,
            struct(*comparison_cols).alias(side),
            col("line").alias(f"{side}_line"),
        )

    columns_by_kind = {"attributes": entity.compared_attributes, **entity.references}
    change_cases = [
        when(col("old")[kind] != col("new")[kind], kind) for kind in columns_by_kind
    ]
    return (
        get_latest_lines(old_load_id, "old")
        .join(get_latest_lines(new_load_id, "new"), list(entity.key))
        .where(col("old_line") != col("new_line"))
        .select(
            *entity.key,
            coalesce(*change_cases, lit("noise")).alias("change_kind"),
            "old_line",
            "new_line",
        )
    )


def _case_by_entity(model: Model, build_expr: Callable[[Entity], Column]) -> Column:
    """Select the ``build_expr`` result for each row's ``entity``, or null if the entity isn't declared."""
    return coalesce(
        *(
            when(col("entity") == entity.name, build_expr(entity))
            for entity in model.declared
        )
    )
