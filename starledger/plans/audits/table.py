"""Audits of the keyed table: record validation and reconciliation against the catalog."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.defaults import POPULAR_STARS, STORED_DAY
from starledger.functions.records import has_usable_language
from starledger.functions.times import end_of_day, instant
from starledger.jobs import job
from starledger.schemas import RECORD_SCHEMA
from starledger.sources.outputs import write_table
from starledger.sources.scratch import new_scratch_path
from starledger.sources.tables import CATALOG, STORED_REPOS

_REQUIRED_FIELDS = ("name", "stars", "forks", "created_at", "updated_at", "url")
_COUNT_FIELDS = ("stars", "forks")
_TIME_FIELDS = ("created_at", "updated_at")


def require_record_columns(repos: DataFrame) -> None:
    """Raise a `ValueError` listing every record column that is missing or has the wrong type."""
    actual_types = dict(repos.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in RECORD_SCHEMA
    }
    errors = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'absent')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise ValueError(f"Not a table of records: {'; '.join(errors)}")


def find_violations(repos: DataFrame, as_of: date) -> DataFrame:
    """Return one row per id, field and violated rule. Dates after `as_of` count as future."""
    require_record_columns(repos)
    violations = F.array(
        *(
            F.when(is_violated, _violation_struct(field, problem))
            for field, problem, is_violated in _build_validation_rules(as_of)
        )
    )
    parsed = repos.withColumns(
        {f"{field}_instant": instant(field) for field in _TIME_FIELDS}
    )
    exploded = parsed.select("id", F.explode(violations).alias("violation"))
    return exploded.filter(F.col("violation").isNotNull()).select("id", "violation.*")


def _build_validation_rules(as_of: date) -> list[tuple[str, str, Column]]:
    timestamps = {field: F.col(f"{field}_instant") for field in _TIME_FIELDS}
    rules = [(field, "missing", F.isnull(field)) for field in _REQUIRED_FIELDS]
    rules += [(field, "negative", F.col(field) < 0) for field in _COUNT_FIELDS]
    rules.append(("language", "unusable", ~has_usable_language()))
    for field, timestamp in timestamps.items():
        rules.append((field, "unreadable", F.isnotnull(field) & timestamp.isNull()))
        rules.append((field, "future", timestamp >= end_of_day(as_of)))
    rules.append(
        (
            "updated_at",
            "before_creation",
            timestamps["updated_at"] < timestamps["created_at"],
        )
    )
    return rules


def _violation_struct(field: str, problem: str) -> Column:
    return F.struct(
        F.lit(field).alias("field"),
        F.lit(problem).alias("problem"),
        F.col(field).cast("string").alias("found"),
    )


def compute_catalog_coverage(
    repos: DataFrame, catalog: DataFrame, popular_stars: int = POPULAR_STARS
) -> DataFrame:
    """Compute the coverage and staleness of stored popular repositories per catalog language."""
    popular = catalog.filter(F.col("stargazers_count") > popular_stars)
    stored = repos.select("id", F.struct("name", "stars", "language").alias("stored"))
    is_matched = F.col("stored").isNotNull()

    def count_mismatches(stored_field: str, catalog_field: str) -> Column:
        return F.count_if(
            is_matched & ~F.col(stored_field).eqNullSafe(F.col(catalog_field))
        )

    stars_behind = F.sum(F.col("stargazers_count") - F.col("stored.stars"))
    return (
        popular.join(stored, "id", "left")
        .groupBy("language")
        .agg(
            F.count("*").alias("repos"),
            F.count_if(is_matched).alias("matched_repos"),
            (F.count_if(is_matched) / F.count("*")).alias("coverage"),
            count_mismatches("stored.language", "language").alias("other_language"),
            count_mismatches("stored.name", "full_name").alias("other_name"),
            F.zeroifnull(stars_behind).alias("stars_behind"),
        )
    )


@job
def validate_stored_repos(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = STORED_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Validate the stored table's schema and values, and write all violations to a table."""
    # Infer the schema from the files: the declared schema would mask a missing column with nulls.
    repos = spark.read.parquet(STORED_REPOS.path(data_dir))
    return write_table(
        find_violations(repos, as_of), folder or new_scratch_path(spark, "violations")
    )


@job
def table_coverage_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stored table's coverage of popular catalog entries, and how stale it is."""
    return compute_catalog_coverage(
        STORED_REPOS.read(spark, data_dir), CATALOG.read(spark, data_dir)
    )
