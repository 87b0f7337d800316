"""Window operators over each key's rows in delivery order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

# An ordering starts with a column that identifies the load, followed by the row number within that load.
# LOAD_ORDER sorts by business month. ARRIVAL_ORDER sorts by landing time, which differs only if a month is
# re-ingested after later ones.
LOAD_ORDER = ("load_id", "load_row")
ARRIVAL_ORDER = ("load_dts", "load_row")

STRETCH_ROWS = 50_000

# Number of hash buckets used for skew detection.
_SLOTS = 16_384


def get_first_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the first row for each key."""
    return get_top_n_rows(rows, key, order, 1).drop("position")


def get_last_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the last row for each key."""
    return get_first_rows(rows, key, [f"{column} DESC" for column in order])


def get_top_n_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key with a 1-based ``position``. ``order`` takes terms such as 'x DESC'.

    Spark plans this as a window group limit before the shuffle: each task emits at most ``count`` rows per key,
    regardless of how many it read, so skewed keys are reduced map-side.
    """
    return rows.selectExpr(
        "*", f"row_number() {_window_clause(key, order)} AS position"
    ).where(f"position <= {count}")


def detect_skewed_keys(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching every key with too many rows for one task, or None if there are none."""
    return _build_skew_predicate(rows, key, STRETCH_ROWS)


@dataclass(frozen=True)
class Timeline:
    """Skew-aware window operations for comparing adjacent rows of a key in delivery order. Create with ``Timeline.of``.

    A window partitioned by key sends all rows of a key to one task, and a placeholder key can account for much of a
    drop. Skewed keys are therefore split into chunks of consecutive rows that are processed in parallel, each with
    an extra row that summarizes the other chunks. Other keys are not split. Either way the rows are shuffled once.

    ``stretch`` is the chunk ID expression. It evaluates to null for non-skewed keys, and is None if no key is skewed.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    stretch: Column | None

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], order: Sequence[str] = LOAD_ORDER
    ) -> Timeline:
        """Create a timeline, scanning the key columns once to detect skewed keys."""
        is_skewed = detect_skewed_keys(rows, key)
        if is_skewed is None:
            return cls(rows, key, order, None)
        load_col, row_number_col = order[:2]
        chunk_id = struct(
            load_col, floor(col(row_number_col) / STRETCH_ROWS).alias("block")
        )
        return cls(rows, key, order, when(is_skewed, chunk_id))

    def where(self, condition: Column) -> Timeline:
        """Return a timeline of the rows that match ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def with_column(self, name: str, value: Column) -> Timeline:
        """Add a column that is wider than its inputs, computing it after the shuffle unless chunking needs it first."""
        input_rows = (
            self.rows.repartition(*self.key) if self.stretch is None else self.rows
        )
        return replace(self, rows=input_rows.withColumn(name, value))

    def changes(self, value: str) -> Timeline:
        """Drop consecutive duplicates of the non-null ``value`` per key, keeping the first: AABA becomes ABA."""
        changed = self.with_previous(value).where(f"{value} IS DISTINCT FROM previous")
        return replace(self, rows=changed.drop("previous"))

    def with_previous(self, value: str) -> DataFrame:
        """Add ``previous``, the expression ``value`` in the key's previous row, if any. ``value`` must not be null."""
        if self.stretch is None:
            return self.rows.selectExpr(
                "*", f"lag({value}) {_window_clause(self.key, self.order)} AS previous"
            )
        last_value = f"max_by(previous, struct({', '.join(self.order)}))"
        return self._by_stretch(
            start=f"{value} AS previous",
            summary=[f"lag({last_value}) {self._across} AS previous"],
            result={"previous": f"lag(previous) {self._within}"},
        )

    def numbered(self) -> DataFrame:
        """Add ``sequence_no``, a 1-based row number per key, and ``next_load``, the load of the key's next row.

        ``next_load`` comes from the first ordering column and is null in a key's last row.
        """
        load_col = self.order[0]
        if self.stretch is None:
            over = _window_clause(self.key, self.order)
            return self.rows.selectExpr(
                "*",
                f"row_number() {over} AS sequence_no",
                f"lead({load_col}) {over} AS next_load",
            )
        return self._by_stretch(
            start="1 AS sequence_no",
            summary=[
                f"sum(count(*)) {self._across} - count(*) AS sequence_no",
                f"lead(_stretch.{load_col}) {self._across} AS next_load",
            ],
            result={
                "sequence_no": f"sum(sequence_no) {self._within}",
                "next_load": f"coalesce(lead({load_col}) {self._within}, first(next_load) {self._within})",
            },
        )

    def _by_stretch(
        self, start: str, summary: Sequence[str], result: Mapping[str, str]
    ) -> DataFrame:
        """Initialize the rows with ``start``, prepend a ``summary`` row to each chunk, and compute ``result``.

        Summary rows have a null load column, so they sort first and can be filtered out afterwards.
        """
        rows = self.rows.select("*", expr(start), self.stretch.alias("_stretch"))
        summary_rows = (
            rows.where(isnotnull("_stretch"))
            .groupBy(*self.key, "_stretch")
            .agg(*map(expr, summary))
        )
        return (
            rows.unionByName(summary_rows, allowMissingColumns=True)
            .withColumns(
                {name: expr(expression) for name, expression in result.items()}
            )
            .where(isnotnull(self.order[0]))
            .drop("_stretch")
        )

    @property
    def _within(self) -> str:
        return _window_clause([*self.key, "_stretch"], self.order)

    @property
    def _across(self) -> str:
        return _window_clause(self.key, ["_stretch"])


def _window_clause(key: Sequence[str], order: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(f'`{name}`' for name in key)} ORDER BY {', '.join(order)})"


def _build_skew_predicate(
    rows: DataFrame, key: Sequence[str], min_rows: int
) -> Column | None:
    """Build a predicate matching every key with well over ``min_rows`` rows, or return None if there are none.

    Counting by hash bucket instead of by key bounds the size of both the shuffle and the result. A bucket is skewed
    if it exceeds the median bucket by more than ``min_rows``, regardless of table size. Non-skewed keys in the same
    bucket also match, but these false positives are harmless.
    """
    bucket = pmod(xxhash64(*key), lit(_SLOTS))
    bucket_counts = dict(
        rows.groupBy(bucket).count().where(col("count") > min_rows).collect()
    )
    median_count = median(
        bucket_counts.get(bucket_id, 0) for bucket_id in range(_SLOTS)
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > median_count + min_rows
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None
