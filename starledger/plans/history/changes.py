"""Change detection and version history across consecutive sightings of a repository."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.records import (
    has_owner,
    has_usable_language,
    owner,
    short_name,
)
from starledger.jobs import job
from starledger.operators.latest import latest_per_key
from starledger.operators.sequences import with_previous
from starledger.operators.skew import HotKeySegments, sample_for_skew
from starledger.schemas import RECORD_FIELDS
from starledger.sources.outputs import write_table
from starledger.sources.scratch import materialize, new_scratch_path, scratch_scope
from starledger.sources.tables import SIGHTINGS

VERSIONED_FIELDS = ("name", "stars", "forks", "language")


def get_latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return each repository's latest sighting by arrival, with its count of distinct `sightings`.

    The distinct count is aggregated separately, so it shuffles two numbers per row instead of
    whole records. Both sides end up partitioned by id, so the join needs no further shuffle.
    """
    counts = sightings.groupBy("id").agg(F.count_distinct("seq").alias("sightings"))
    latest = latest_per_key(sightings.select(*RECORD_FIELDS, "seq", "polled_at"))
    return latest.join(counts, "id")


def detect_field_changes(sightings: DataFrame, field: str) -> DataFrame:
    """Return the sightings where a non-null `field` changes from `old` to `new`, in poll order.

    Four columns are shuffled once. Duplicate sightings sort together, so they produce no changes.
    """
    values = sightings.select("seq", "id", "polled_at", F.col(field).alias("new"))
    lagged = with_previous(values, ["id"], ["polled_at", "seq"], "new")
    return lagged.withColumnRenamed("previous", "old").filter(
        F.col("old") != F.col("new")
    )


def detect_name_changes(sightings: DataFrame) -> DataFrame:
    """Classify each full name change as a `transfer` to another owner, a `rename`, or `both`."""
    change_type = (
        F.when(short_name("old") == short_name("new"), "transfer")
        .when(owner("old") == owner("new"), "rename")
        .otherwise("both")
    )
    return detect_field_changes(sightings.filter(has_owner()), "name").select(
        "seq",
        "id",
        "polled_at",
        F.col("old").alias("old_name"),
        F.col("new").alias("new_name"),
        change_type.alias("kind"),
    )


def versions(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from the sightings that have a usable language.

    Each row is a run of consecutive sightings of a repository with the same `VERSIONED_FIELDS`.
    Sightings are shuffled once, by id and segment, and collapsed into runs within each segment.
    Small per-segment summaries then identify the runs that continue across a segment boundary.
    """
    usable = sightings.filter(has_usable_language())
    records = usable.select(
        "id", "seq", "polled_at", F.struct(*VERSIONED_FIELDS).alias("content")
    )
    runs = materialize(
        _runs(HotKeySegments(sample_for_skew(records), ["id"], ["seq"]).place(records)),
        "runs",
    )
    boundaries = _flag_continued_runs(runs)
    continuations = boundaries.groupBy(
        "id", F.col("versions_before").alias("version")
    ).agg(
        F.sum("carried").alias("later_sightings"),
        F.min("first_opening").alias("later_seq"),
    )
    version_offsets = boundaries.select("_stretch", "goes_on", "versions_before")
    local_version = F.col("run") - F.zeroifnull("goes_on")
    return (
        runs.join(F.broadcast(version_offsets), "_stretch", "left")
        .filter(local_version > 0)
        .withColumn("version", F.zeroifnull("versions_before") + local_version)
        .join(F.broadcast(continuations), ["id", "version"], "left")
        .select(
            *("id", "version", "content.*", "from_seq"),
            F.coalesce("to_seq", "later_seq").alias("to_seq"),
            "opened_at",
            (F.col("sightings") + F.zeroifnull("later_sightings")).alias("sightings"),
        )
    )


def _runs(segmented: DataFrame) -> DataFrame:
    """Collapse consecutive rows with equal `content` into runs, numbered from 1 per segment."""
    segment_window = Window.partitionBy("id", "_stretch")
    ordered_window = segment_window.orderBy("seq")
    change_flags = {
        flag: ~F.col(column).eqNullSafe(F.lag(column).over(ordered_window))
        for flag, column in (("is_no_copy", "seq"), ("opens", "content"))
    }
    # Keep only the first row of each run, and derive the run's end from the start of the next.
    distinct_count = F.count_if("is_no_copy")
    count_cols = {
        "number": distinct_count.over(ordered_window),
        "last": distinct_count.over(segment_window),
    }
    run_starts = (
        segmented.withColumns(change_flags).withColumns(count_cols).filter("opens")
    )
    next_run_start = F.coalesce(
        F.lead("number").over(ordered_window), F.col("last") + 1
    )
    return run_starts.select(
        *("id", "_stretch", "content"),
        F.row_number().over(ordered_window).cast("long").alias("run"),
        F.col("seq").alias("from_seq"),
        F.lead("seq").over(ordered_window).alias("to_seq"),
        F.col("polled_at").alias("opened_at"),
        (next_run_start - F.col("number")).alias("sightings"),
    )


def _flag_continued_runs(runs: DataFrame) -> DataFrame:
    """Set `goes_on` per hot id segment: 1 if its first run continues the previous run, else 0."""
    summaries = (
        runs.filter(F.col("_stretch").isNotNull())
        .groupBy("id", "_stretch")
        .agg(
            F.min_by(
                F.struct("content", "from_seq", "to_seq", "sightings"), "run"
            ).alias("first"),
            F.max_by("content", "run").alias("last_content"),
            F.max("run").alias("runs"),
        )
    )
    window = Window.partitionBy("id").orderBy("_stretch")
    is_continuation = F.col("first.content").eqNullSafe(
        F.lag("last_content").over(window)
    )
    new_version_count = F.col("runs") - F.col("goes_on")
    return summaries.withColumn("goes_on", is_continuation.cast("int")).select(
        *("id", "_stretch", "goes_on"),
        (F.sum(new_version_count).over(window) - new_version_count).alias(
            "versions_before"
        ),
        (F.col("goes_on") * F.col("first.sightings")).alias("carried"),
        F.expr("if(goes_on = 1, first.to_seq, first.from_seq)").alias("first_opening"),
    )


@job
def latest_sighting_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the poll history to the latest record per repository, by arrival order."""
    return get_latest_sightings(SIGHTINGS.read(spark, data_dir))


@job
def repo_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rename and ownership transfer, so that old names and links can be resolved."""
    return detect_name_changes(SIGHTINGS.read(spark, data_dir))


@job
def repo_version_history(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write one row per version of each repository, with its validity interval."""
    with scratch_scope(spark):
        history = versions(SIGHTINGS.read(spark, data_dir))
        return write_table(history, folder or new_scratch_path(spark, "versions"))
