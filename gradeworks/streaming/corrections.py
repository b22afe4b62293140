"""Maintain the gold table and its top-pupil ranking from a stream of corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradeworks import pupils
from gradeworks.functions.columns import holds
from gradeworks.operators.joins import broadcast_if_small
from gradeworks.operators.ranking import RANK_COLUMN, top_k
from gradeworks.operators.stacking import union_by_name
from gradeworks.plans.corrections import (
    merge_updates,
    get_rejected_updates,
    get_latest_updates,
    with_merge_columns,
)
from gradeworks.plans.report import TOP_K, get_ranking_order, with_finite_measures
from gradeworks.sources.batches import BUCKET, VersionedTable, BucketedTables, id_bucket
from gradeworks.storage import exists, is_complete, join, materialize
from gradeworks.streaming.job import StreamJob

_RANKING_COLUMNS = ("subject", "row_id", "school", *pupils.GRADES)
_RANKING_SCHEMA = "subject string, row_id bigint, school string, g1 double, g2 double, g3 double, is_cutoff boolean, rk bigint"
_ROW_ID_RANGE_SIZE = 65_536


class GoldUpsert(StreamJob):
    """Merge corrections and withdrawals into the stored ``gold`` table, regardless of arrival order.

    Withdrawn rows move to the ``withdrawn`` table as tombstones, so that an older update cannot reinsert them.
    """

    def __init__(
        self,
        gold: DataFrame,
        updates: DataFrame,
        folder: str,
        n_buckets: int | None = None,
    ):
        super().__init__(updates, folder, n_buckets)
        self._initial = with_merge_columns(gold.drop(BUCKET))
        schemas = dict.fromkeys(["gold", "withdrawn"], self._initial.schema)
        bucket = id_bucket("row_id", _ROW_ID_RANGE_SIZE, self.n_buckets)
        self._tables = BucketedTables(self.spark, folder, schemas, bucket)

    def start(self, **trigger) -> StreamingQuery:
        if not is_complete(self.spark, join(self.folder, "gold")) and not exists(
            self.spark, self.progress
        ):
            self._tables.fill("gold", self._initial)
        return super().start(**trigger)

    def transform(self, source: DataFrame) -> DataFrame:
        return source

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.log("quarantine").append(batch_id, get_rejected_updates(batch))
        updates = materialize(get_latest_updates(batch))
        self._tables.merge(
            batch_id,
            updates,
            lambda gold, withdrawn: merge_updates(gold, withdrawn, updates)[:2],
        )

    def result(self) -> DataFrame:
        return self._tables.read("gold")

    def quarantined(self) -> DataFrame:
        """Return the distinct updates that were rejected for a missing row ID or timestamp."""
        return self.log("quarantine").read().distinct()


class TopPupils(StreamJob):
    """Maintain the top ten rows per subject as grades are corrected and rows are withdrawn.

    The stored ranking holds up to ``reserve`` rows per subject plus a cutoff marker with a past row's grades;
    every row that outranks the cutoff is included. Each batch is ranked against the stored ranking only. Gold is
    rescanned only when so many top rows have dropped out that a cutoff enters the top ten.
    """

    def __init__(
        self,
        gold: DataFrame,
        updates: DataFrame,
        folder: str,
        n_buckets: int | None = None,
        reserve: int = 200,
    ):
        if reserve < TOP_K:
            raise ValueError(f"The reserve must cover at least {TOP_K} places.")
        super().__init__(updates, folder, n_buckets)
        self._gold = gold
        self._reserve = reserve

    def transform(self, source: DataFrame) -> DataFrame:
        return get_latest_updates(source)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch)
        self._winners.merge(
            batch_id,
            updates,
            lambda existing: [get_latest_updates(existing.union(updates))],
        )
        if self._leaders.last(before=batch_id) is not None:
            ranking = materialize(
                self._rank(
                    self._leaders.read(before=batch_id).drop(RANK_COLUMN), updates
                )
            )
            if ranking.filter(
                F.col("is_cutoff") & (F.col(RANK_COLUMN) <= TOP_K)
            ).isEmpty():
                self._leaders.replace(batch_id, ranking)
                return
        self._leaders.replace(batch_id, self._rank_all())

    def result(self) -> DataFrame:
        ranking = (
            self._rank_all() if self._leaders.last() is None else self._leaders.read()
        )
        return ranking.filter(F.col(RANK_COLUMN) <= TOP_K).select(
            "subject", RANK_COLUMN, "row_id", "school", *pupils.GRADES
        )

    def _rank_all(self) -> DataFrame:
        uncorrected = self._gold.select(
            *_RANKING_COLUMNS, F.lit(False).alias("is_cutoff")
        )
        return self._rank(uncorrected, self._winners.read("corrections"))

    def _rank(self, rows: DataFrame, updates: DataFrame) -> DataFrame:
        """Apply the latest ``updates`` to ``rows`` and keep each subject's top rows, up to and including a cutoff."""
        is_stale = (F.col("row_id") == F.col("corrected_id")) & ~F.col("is_cutoff")
        unchanged = rows.join(
            broadcast_if_small(updates.selectExpr("row_id AS corrected_id")),
            is_stale,
            "left_anti",
        )
        corrected = updates.filter(~holds(F.col("withdrawn"))).select(
            *_RANKING_COLUMNS, F.lit(False).alias("is_cutoff")
        )
        candidates = with_finite_measures(union_by_name([unchanged, corrected]))
        ranked = top_k(
            candidates,
            ["subject"],
            [*get_ranking_order(candidates), F.desc("is_cutoff")],
            self._reserve + 1,
        )
        flagged = ranked.withColumn(
            "is_cutoff", F.col("is_cutoff") | (F.col(RANK_COLUMN) > self._reserve)
        )
        cutoff_rank = F.min(F.when(F.col("is_cutoff"), F.col(RANK_COLUMN))).over(
            Window.partitionBy("subject")
        )
        return (
            flagged.withColumn("is_listed", ~holds(F.col(RANK_COLUMN) > cutoff_rank))
            .filter("is_listed")
            .drop("is_listed")
        )

    @property
    def _winners(self) -> BucketedTables:
        bucket = id_bucket("row_id", _ROW_ID_RANGE_SIZE, self.n_buckets)
        return BucketedTables(
            self.spark, self.folder, {"corrections": self._changes.schema}, bucket
        )

    @property
    def _leaders(self) -> VersionedTable:
        return VersionedTable(self.spark, join(self.folder, "ranking"), _RANKING_SCHEMA)
