"""Build the rows of the date dimension and the fact table from a batch of sales records."""

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    desc,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tillhouse.functions.dates import extract_date_parts
from tillhouse.functions.keys import date_key, hash_key
from tillhouse.functions.text import file_stem
from tillhouse.operators.dedup import count_keys, keep_first
from tillhouse.operators.key_filter import KeyBloomFilter, should_prefilter
from tillhouse.operators.packed_ids import PackedIds
from tillhouse.sales.tickets import SALE_KEY, drop_missing_amounts, with_color
from tillhouse.schemas import FILE_ORDER
from tillhouse.sources.csv_format import SALES_CSV
from tillhouse.storage import COMPACT_CODEC, materialize
from tillhouse.warehouse.overview import BatchSummary, summarize_batch
from tillhouse.warehouse.slices import SLICE_COLUMN, Period, in_slices, get_slice_count
from tillhouse.warehouse.staging import sale_month, stage_sales
from tillhouse.warehouse.store import RowsByMonth, Warehouse
from tillhouse.warehouse.validation import Check, malformed_date_check, missing

# A date may be a replay if its incoming and stored row counts are within this factor. Affects performance only.
_REPLAY_FACTOR = 4
# Each month written directly from the input costs one scan of it. Months beyond this limit are shuffled.
_MAX_PASSES = 36


def _build_date_dim(
    rows: DataFrame, date_column: str, separator: str, order_by: Sequence[str]
) -> DataFrame:
    # 2023-1-11 and 2023-11-1 have the same key, so deduplication order matters here too.
    dates_df = rows.withColumns(
        {
            "id": date_key(date_column, separator),
            **extract_date_parts(date_column, separator),
        }
    )
    return (
        keep_first(dates_df, ["id"], order_by)
        .filter("year IS NOT NULL")
        .select("id", "year", "month", "day")
    )


def with_uid_hash(tickets: DataFrame) -> DataFrame:
    """Add ``uid_hash``, a hash of the full uid used to match resends to stored sales."""
    return tickets.withColumn("uid_hash", xxhash64("uid"))


def _to_fact_rows(staged_df: DataFrame) -> DataFrame:
    return staged_df.selectExpr(
        "sales_id AS id",
        "ticket_id",
        "amount AS sales",
        "quantity",
        "currency_id AS currency",
        "date_id AS date",
        "color AS product",
        "sale_date",
        "source_file",
        "sale_month",
        "landed_at",
        "uid_hash",
        "NULL AS original",
        "NULL AS resent",
    )


class _DuplicateCandidates(NamedTuple):
    """A prefilter: within ``periods``, only rows matching the ``keys`` Bloom filter need deduplication."""

    periods: Collection[Period]
    keys: KeyBloomFilter


@dataclass(frozen=True, eq=False)
class SalesBatch:
    """A batch of sales rows to load. Deduplication keeps the first row per key, sorted by ``order``."""

    rows: DataFrame
    order: Sequence[str] = FILE_ORDER

    tables = ("date_dim", "sales_fact")

    @cached_property
    def overview(self) -> BatchSummary:
        """A summary of the batch's dates and currencies, with ``amount`` reduced to a non-null indicator."""
        df = self.rows.withColumn("amount", when(isnotnull("amount"), 1))
        return summarize_batch(df, ["sale_date", "currency", "amount"], self.order)

    @property
    def _period(self) -> Column:
        """A row's date, or its month if the batch has too many dates to collect."""
        return (
            col("sale_date")
            if self.overview.is_small
            else sale_month("sale_date").cast("string")
        )

    @cached_property
    def periods(self) -> list[Period]:
        """The batch's dates or months, with their row counts."""
        counts_df = self.overview.rows.select(
            sale_month("sale_date").alias("month"), self._period.alias("name"), "lines"
        )
        row_counts = Counter()
        for month, name, row_count in (
            counts_df
            if self.overview.is_small
            else counts_df.groupBy("month", "name").sum("lines")
        ).collect():
            row_counts[month, name] += row_count
        return [Period(*period, row_count) for period, row_count in row_counts.items()]

    @property
    def months(self) -> set[int]:
        """The fact table's month partitions covered by the batch. Their number is bounded by the calendar."""
        return {period.month for period in self.periods}

    @property
    def line_count(self) -> int:
        return sum(period.rows for period in self.periods)

    def _within(self, periods: Collection[Period]) -> Column:
        return self._period.isin([period.name for period in periods])

    def stage(self, df: DataFrame) -> DataFrame:
        """Apply :func:`stage_sales` to a subset of the batch's rows."""
        date_currency_df = self.overview.rows.select("sale_date", "currency").distinct()
        return stage_sales(df, date_currency_df if self.overview.is_small else None)

    def _replayed(
        self, stored_df: DataFrame, stored_counts: Counter
    ) -> tuple[set[Period], list[_DuplicateCandidates]]:
        """Return the periods whose sale keys are all in ``stored_df``, given its per-period ``stored_counts``.

        For large, partially stored periods, also return a Bloom filter of the keys that are not stored yet.
        """
        candidates = {
            p
            for p in self.periods
            if 1 / _REPLAY_FACTOR <= stored_counts[p.name] / p.rows <= _REPLAY_FACTOR
        }
        if not candidates:
            return candidates, []
        incoming_df = drop_missing_amounts(self.rows).select(
            *SALE_KEY, lit(False).alias("is_stored")
        )
        num_partitions = get_slice_count(
            sum(p.rows + stored_counts[p.name] for p in candidates)
        )
        keys_df = (
            incoming_df.union(stored_df)
            .filter(self._within(candidates))
            .repartition(num_partitions, *SALE_KEY)
        )
        new_keys_df = (
            keys_df.groupBy(*SALE_KEY)
            .agg(bool_or("is_stored").alias("is_stored"))
            .filter("NOT is_stored")
        )
        if should_prefilter(sum(p.rows for p in candidates)):
            new_keys_df = materialize(new_keys_df, "absent-keys", COMPACT_CODEC)
        partial_period_names = {
            name for (name,) in new_keys_df.select(self._period).distinct().collect()
        }
        partial_periods = {p for p in candidates if p.name in partial_period_names}
        if not should_prefilter(sum(p.rows for p in partial_periods)):
            return candidates - partial_periods, []
        return candidates - partial_periods, [
            _DuplicateCandidates(
                partial_periods, KeyBloomFilter(new_keys_df.select(*SALE_KEY))
            )
        ]

    def _late(
        self, df: DataFrame, stored_counts: Counter
    ) -> list[_DuplicateCandidates]:
        """Build a Bloom filter of late-arriving keys to prune stored keys in periods with far more stored rows."""
        late_periods = [
            p for p in self.periods if stored_counts[p.name] > p.rows * _REPLAY_FACTOR
        ]
        if not should_prefilter(sum(stored_counts[p.name] for p in late_periods)):
            return []
        return [
            _DuplicateCandidates(
                late_periods,
                KeyBloomFilter(
                    df.filter(self._within(late_periods) & ~col("is_stored")).select(
                        *SALE_KEY
                    )
                ),
            )
        ]

    def _busy_months(self, stored_counts: Counter) -> dict[int, list[Period]]:
        """Group periods with few or no stored sales by month, keeping months where they have many incoming rows."""
        new_periods = defaultdict(list)
        row_counts = Counter()
        for period in self.periods:
            if stored_counts[period.name] * _REPLAY_FACTOR < period.rows:
                new_periods[period.month].append(period)
                row_counts[period.month] += period.rows
        return {
            month: new_periods[month]
            for month, count in row_counts.most_common(_MAX_PASSES)
            if should_prefilter(count)
        }

    def _repeats(
        self, df: DataFrame, periods: Collection[Period], stored_counts: Counter
    ) -> KeyBloomFilter:
        """Build a Bloom filter of the duplicate keys within ``periods``. ``df`` includes the stored keys."""
        keys_df = df.filter(self._within(periods)).select(*SALE_KEY)
        counts_df = count_keys(
            keys_df,
            get_slice_count(sum(p.rows + stored_counts[p.name] for p in periods)),
        )
        return KeyBloomFilter(counts_df.filter("count > 1").drop("count"))

    def _firsts(
        self,
        df: DataFrame,
        periods: Collection[Period],
        prefilters: Collection[_DuplicateCandidates],
    ) -> DataFrame:
        """Apply ``prefilters``, then return a fact row for the first occurrence of each key that is not stored yet."""
        for prefilter in prefilters:
            df = prefilter.keys.matching(df, among=self._within(prefilter.periods))
        if prefilters:
            remaining_counts = dict(df.groupBy(self._period).count().collect())
            periods = [
                p._replace(rows=remaining_counts[p.name])
                for p in periods
                if p.name in remaining_counts
            ]
        color_packer = PackedIds(
            "color", uuids=1, row_count=sum(p.rows for p in periods)
        )
        sliced_df = in_slices(color_packer.pack(df), self._period, periods, SALE_KEY)
        sales_df = keep_first(
            sliced_df, [*SALE_KEY, SLICE_COLUMN], [desc("is_stored"), *self.order]
        ).filter("NOT is_stored")
        return _to_fact_rows(self.stage(color_packer.unpack(sales_df)))

    def new_rows(self, table: str, warehouse: Warehouse) -> DataFrame | RowsByMonth:
        """Return the rows to insert. The date is part of the sale key, so only the batch's month partitions are read.

        Rows are shuffled at most once, together with the stored keys for their dates, which take precedence. Fully
        replayed dates are detected from their keys, and their rows skip the shuffle. So do rows with a unique key in
        a high-volume month, which are written directly from the input to the month's partition.
        """
        if table == "date_dim":
            return warehouse.absent(
                table, _build_date_dim(self.overview.rows, "sale_date", "-", self.order)
            )
        incoming_df = with_color(with_uid_hash(drop_missing_amounts(self.rows)))
        df = incoming_df.withColumn("is_stored", lit(False))
        periods, stored_counts, prefilters = self.periods, Counter(), []
        if warehouse.has_rows(table):
            stored_df = warehouse.stored(table, self.months).filter(
                self._within(periods)
            )
            stored_df = stored_df.select(
                *SALE_KEY, lit(True).alias("is_stored")
            ).dropna()
            stored_counts = Counter(
                dict(stored_df.groupBy(self._period).count().collect())
            )
            replayed, prefilters = self._replayed(stored_df, stored_counts)
            df = df.unionByName(stored_df, allowMissingColumns=True).filter(
                ~self._within(replayed).eqNullSafe(True)
            )
            periods = [
                p._replace(rows=p.rows + stored_counts[p.name])
                for p in periods
                if p not in replayed
            ]
            prefilters += self._late(df, stored_counts)
        if not (large_months := self._busy_months(stored_counts)):
            return self._firsts(df, periods, prefilters)
        new_periods = [
            p for month_periods in large_months.values() for p in month_periods
        ]
        duplicate_filter = self._repeats(df, new_periods, stored_counts)
        unique_by_month = {
            month: duplicate_filter.others(
                incoming_df.filter(self._within(large_months[month]))
            )
            for month in large_months
        }
        return RowsByMonth(
            self._firsts(
                df,
                periods,
                [*prefilters, _DuplicateCandidates(new_periods, duplicate_filter)],
            ),
            {
                month: _to_fact_rows(self.stage(sales_df))
                for month, sales_df in unique_by_month.items()
            },
        )

    def checks(self, table: str) -> list[Check]:
        return [malformed_date_check() if table == "date_dim" else missing("amount")]


@dataclass(frozen=True, eq=False)
class DailyGrainBatch(SalesBatch):
    """A batch of sales rows to load at the legacy grain of one fact per colourway and day.

    The day's first ticket is kept and later ones are dropped, not summed. These facts have no ticket,
    quantity or currency, and belong in a separate warehouse.
    """

    tables = ("sales_fact",)

    def new_rows(self, table: str, warehouse: Warehouse) -> DataFrame:
        """Return the rows to insert, repartitioning before the sort so task memory is independent of input files."""
        key = concat("uid", "sale_date")
        df = (
            drop_missing_amounts(self.rows)
            .repartition(get_slice_count(self.line_count), key)
            .withColumn("colorway_day", key)
        )
        deduplicated_df = with_color(
            with_uid_hash(keep_first(df, ["colorway_day"], self.order))
        )
        new_df = warehouse.absent(
            table, deduplicated_df.withColumn("id", hash_key("colorway_day"))
        )
        staged_df = self.stage(in_slices(new_df, self._period, self.periods, ["id"]))
        null_columns = dict.fromkeys(
            ("ticket_id", "quantity", "currency_id"), lit(None)
        )
        return _to_fact_rows(
            staged_df.withColumns({"sales_id": col("id"), **null_columns})
        )

    def checks(self, table: str) -> list[Check]:
        return [missing("amount")]


@dataclass(frozen=True, eq=False)
class FileDatesBatch:
    """A file listing whose dates are parsed from names ending in ``_Y_M_D.csv``. Days without sales get a row too."""

    rows: DataFrame

    tables = ("date_dim",)

    @property
    def overview(self) -> BatchSummary:
        return BatchSummary(self.rows.selectExpr("1L AS lines"), is_small=False)

    def new_rows(self, table: str, warehouse: Warehouse) -> DataFrame:
        path = col("file_path")
        files_df = self.rows.filter(
            path.startswith(SALES_CSV.folder) & path.rlike(r"(_\d{1,4}){3}\.csv\z")
        )
        return warehouse.absent(
            table,
            _build_date_dim(
                files_df.withColumn("stem", file_stem(path)), "stem", "_", ["file_path"]
            ),
        )

    def checks(self, table: str) -> list[Check]:
        return []
