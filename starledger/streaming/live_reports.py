"""Incrementally maintained reports over each repository's latest record.

Batches may arrive in any order: a message applies only if it is newer than its id's stored record.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.defaults import LAST_DAY
from starledger.jobs import job
from starledger.operators.latest import latest_per_key
from starledger.operators.messages import parse_accepted_records
from starledger.operators.ranking import rank_languages, top_k
from starledger.operators.search import TRENDING, Search
from starledger.sources.journal import Journal
from starledger.sources.tables import MESSAGES
from starledger.streaming.base import MicroBatchJob
from starledger.streaming.state import (
    latest_by_id,
    net_revisions,
    revision,
    split_by_ids,
)


class LiveLanguageCounts(MicroBatchJob):
    """Updates the language report incrementally by retracting old records and adding new ones."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._records = self.journal(
            "records",
            "seq BIGINT, id BIGINT, language STRING, stars BIGINT",
            fold=latest_by_id,
        )
        self._report = self.journal(
            "report",
            "language STRING, repo_count BIGINT, total_stars BIGINT, place INT",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_accepted_records(stream, ["id", "language", "stars"]).drop(
            "sent_at"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = revision(*_upsert(self._records, batch, batch_id)).select(
            "language",
            F.col("sign").alias("repo_count"),
            (F.col("sign") * F.zeroifnull("stars")).alias("total_stars"),
        )
        counts = (
            changes.unionByName(self._report.read(before=batch_id).drop("place"))
            .groupBy("language")
            .agg(
                F.sum("repo_count").alias("repo_count"),
                F.sum("total_stars").alias("total_stars"),
            )
        )
        self._report.replace(
            batch_id, rank_languages(counts.filter(F.col("repo_count") > 0))
        )

    def result(self) -> DataFrame:
        return self._report.read()


class LiveTrendingList(MicroBatchJob):
    """Incrementally maintains the top-k list of popular new repositories.

    If no ranked repository loses stars, the new list depends only on the old list and the batch.
    A changelog of all search matches is also stored. It is read only when a ranked repository is
    demoted, so that another repository can move up without a new message.
    """

    def __init__(
        self,
        spark: SparkSession,
        as_of: date,
        folder: str | None = None,
        search: Search = TRENDING,
    ):
        super().__init__(spark, folder)
        self._as_of = as_of
        self._search = search
        details_ddl = "name STRING, stars BIGINT, language STRING"
        record_ddl = f"seq BIGINT, id BIGINT, {details_ddl}"
        self._records = self.journal("records", record_ddl, fold=latest_by_id)
        change_ddl = f"id BIGINT, {details_ddl}, sign INT"
        self._changes = self.journal("match-changes", change_ddl, fold=net_revisions)
        self._list = self.journal("list", f"id BIGINT, place INT, {details_ddl}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Parse records, nulling all but `seq` and `id` for those that do not match the search."""
        records = parse_accepted_records(
            stream, ["id", "name", "stars", "language", "created_at"]
        )
        flagged = records.withColumn(
            "matches", self._search.matches_record(self._as_of)
        )
        detail_cols = (
            F.when(F.col("matches"), F.col(name)).alias(name)
            for name in ("name", "stars", "language")
        )
        return flagged.select("seq", "id", *detail_cols)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        old, new = _upsert(self._records, batch, batch_id)
        changes = net_revisions(
            revision(old, new).filter("stars is not null").drop("seq")
        )
        prior_top_k = (
            self._list.read(before=batch_id).drop("place").withColumn("sign", F.lit(1))
        )
        candidates = _get_unretracted_rows(
            prior_top_k.unionByName(self._changes.append(batch_id, changes))
        )
        if _has_demoted_repo(prior_top_k, candidates):
            candidates = _get_unretracted_rows(self._changes.read(before=batch_id + 1))
        self._list.replace(batch_id, top_k(candidates, "stars", self._search.top_k))

    def result(self) -> DataFrame:
        return self._list.read()


def _get_unretracted_rows(changes: DataFrame) -> DataFrame:
    """Return the rows that `changes` adds and does not retract."""
    return net_revisions(changes).filter("sign > 0").drop("sign")


def _has_demoted_repo(prior_top_k: DataFrame, candidates: DataFrame) -> bool:
    """Return whether any previously ranked repository lost stars or is no longer a candidate."""
    changes_by_id = revision(
        prior_top_k.select("id", "stars"), candidates.select("id", "stars")
    ).groupBy("id")
    deltas = changes_by_id.agg(
        F.sum("sign").alias("rows"), F.expr("sum(sign * stars)").alias("gain")
    )
    return not deltas.filter("rows < 0 or gain < 0").isEmpty()


def _upsert(
    journal: Journal, batch: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch into `journal`; return the latest records for its ids before and after."""
    incoming = journal.append(batch_id, latest_by_id(batch))
    prior_state, _ = split_by_ids(journal.read(before=batch_id), incoming)
    return latest_per_key(prior_state), latest_per_key(
        prior_state.unionByName(incoming)
    )


@job
def stream_language_counts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Maintain the language report, moving a repository's count when its language changes."""
    return LiveLanguageCounts(spark, folder).catch_up(MESSAGES.stream(spark, data_dir))


@job
def stream_trending_repos(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LAST_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Maintain the top ten popular new repositories, even when one of them loses stars."""
    return LiveTrendingList(spark, as_of, folder).catch_up(
        MESSAGES.stream(spark, data_dir)
    )
