"""Incremental updates for values that depend on a symbol's full history, without rescanning it.

The store holds every close, plus each symbol's tail: its latest bars and their derived values. New
bars and recent corrections are computed incrementally from the tail. Only an older correction
triggers a full recompute of the symbol's history, which reads just that symbol's bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, IntegerType

from weekahead.operators.feed import current_bars
from weekahead.operators.quality import get_latest_bars
from weekahead.operators.rows import get_latest_rows
from weekahead.schemas import BAR_KEY, DELIVERY_ORDER, build_schema
from weekahead.sources.keyed_table import KeyedTable
from weekahead.sources.storage import join_path, materialize

# Incremental loads overlap by a week or two. A longer tail means fewer full recomputes and does not
# affect results.
TAIL_BARS = 15
N_BUCKETS = 16

_CLOSE_COLUMNS = (*BAR_KEY, "close_price", *DELIVERY_ORDER)


@dataclass(frozen=True)
class SymbolHistoryStore:
    """Store for a streaming job's closes and the ``derived`` columns of each symbol's latest bars.

    ``derive`` receives bars with null derived columns and populates them. A symbol's first bar may
    already be populated. It then has a non-null close and seeds the calculation in place of all
    earlier bars.
    """

    spark: SparkSession
    job_dir: str
    derived: dict[str, DataType]
    derive: Callable[[DataFrame], DataFrame]
    n_buckets: int = N_BUCKETS

    @property
    def closes(self) -> KeyedTable:
        """Table of closes from the latest delivery of each bar."""
        return self._table(
            "bars", build_schema(*_CLOSE_COLUMNS), BAR_KEY, DELIVERY_ORDER
        )

    @property
    def tails(self) -> KeyedTable:
        """Table of each symbol's latest bars and derived columns, indexed by ``bars_back``."""
        schema = build_schema(*_CLOSE_COLUMNS, bars_back=IntegerType(), **self.derived)
        return self._table("tails", schema, ["symbol", "bars_back"])

    def advance(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a feed batch and return the updated tails of the symbols it contains."""
        self.closes.upsert(current_bars(batch_df), batch_id)
        new_bars_df = self.closes.written_after(batch_id - 1)
        affected_symbols_df = materialize(
            new_bars_df.groupBy("symbol").agg(F.min("trade_date").alias("first_new"))
        )
        anchored_df = self._anchored_tails(affected_symbols_df, batch_id - 1)

        unanchored_df = materialize(
            affected_symbols_df.select("symbol").join(
                anchored_df, "symbol", "left_anti"
            )
        )
        full_history_df = self.closes.read(within=unanchored_df)
        after_anchor_df = anchored_df.filter("trade_date > anchor").select(
            *_CLOSE_COLUMNS
        )
        bar_versions_df = after_anchor_df.union(
            new_bars_df.join(anchored_df, "symbol", "left_semi")
        )
        bars_df = get_latest_rows(bar_versions_df, BAR_KEY, DELIVERY_ORDER).union(
            full_history_df
        )
        anchor_bars_df = anchored_df.filter("trade_date = anchor").drop("anchor")
        recomputed_df = self.derive(
            anchor_bars_df.unionByName(bars_df, allowMissingColumns=True)
        )

        before_anchor_df = anchored_df.filter("trade_date < anchor").drop("anchor")
        self.tails.upsert(
            get_latest_bars(before_anchor_df.unionByName(recomputed_df), TAIL_BARS),
            batch_id,
        )
        return self.tails.written_after(batch_id - 1)

    def _table(self, name: str, *table_args) -> KeyedTable:
        return KeyedTable(
            self.spark,
            join_path(self.job_dir, name),
            *table_args,
            n_buckets=self.n_buckets
        )

    def _anchored_tails(
        self, affected_symbols_df: DataFrame, version: int
    ) -> DataFrame:
        """Return tails with an ``anchor``, the date of the last non-null close before new bars."""
        tails_df = self.tails.read(affected_symbols_df.select("symbol"), version).join(
            affected_symbols_df, "symbol"
        )
        candidate_date = expr(
            "if(trade_date < first_new AND close_price IS NOT NULL, trade_date, null)"
        )
        anchored_df = tails_df.withColumn(
            "anchor", F.max(candidate_date).over(Window.partitionBy("symbol"))
        )
        return materialize(
            anchored_df.filter("anchor IS NOT NULL").drop("first_new", "bars_back")
        )
