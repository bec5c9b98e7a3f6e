"""User history (SCD Type 2): the versions that the merge overwrites and their validity periods."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampType

from millrace import schemas
from millrace.functions.records import fill_null_country, flatten_device
from millrace.functions.times import utc_date, utc_minute
from millrace.operators.asof import asof_join
from millrace.operators.latest import greatest_per_key
from millrace.operators.ordered import with_next, with_previous
from millrace.operators.skew import ROWS_PER_SALT, aggregate_with_skew_handling
from millrace.sources.scratch import materialize

HISTORY_SCHEMA = (
    StructType()
    .add("user_id", StringType())
    .add("valid_from", TimestampType())
    .add("valid_to", TimestampType())
    .add("country_code", StringType())
    .add("device_os", StringType())
    .add("device_version", IntegerType())
)

_TRACKED_COLUMNS = ("country_code", "device_os", "device_version")


def user_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the stored and incoming user rows that have both ``user_id`` and ``created_at``."""
    versions = stored.unionByName(incoming).dropna(subset=["user_id", "created_at"])
    return flatten_device(fill_null_country(versions))


def validity_periods(
    versions: DataFrame, rows_per_lane: int = ROWS_PER_SALT
) -> DataFrame:
    """Return one row per change of a user's country or device, valid until the user's next change."""
    return _transform_per_user(
        versions.select("user_id", "created_at", *_TRACKED_COLUMNS),
        _build_validity_periods,
        rows_per_lane,
    )


def country_moves(versions: DataFrame, rows_per_lane: int = ROWS_PER_SALT) -> DataFrame:
    """Count moves and distinct users for each pair of known origin and destination countries."""
    with_known_country = versions.filter(F.col("country_code") != schemas.UNKNOWN)
    return (
        _transform_per_user(
            with_known_country.select("user_id", "created_at", "country_code"),
            _find_country_changes,
            rows_per_lane,
        )
        .groupBy("from_code", "to_code")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def join_countries_as_of(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each event to its user's country code as of the event timestamp."""
    country_versions = versions.select(
        "user_id", F.col("created_at").alias("version_time"), "country_code"
    )
    joined = asof_join(
        events.select("event_id", "user_id", "event_timestamp"),
        materialize(country_versions, "user-versions"),
        key="user_id",
        row_time="event_timestamp",
        version_time="version_time",
    )
    return joined.select(
        "event_id", "user_id", "event_timestamp", "country_code", "version_time"
    )


def _transform_per_user(
    versions: DataFrame, transform: Callable[[DataFrame], DataFrame], rows_per_lane: int
) -> DataFrame:
    """Apply ``transform`` per user, materializing first so hot key detection does not reparse the input."""
    return aggregate_with_skew_handling(
        materialize(versions, "user-versions"), ["user_id"], transform, rows_per_lane
    )


def _build_validity_periods(versions: DataFrame) -> DataFrame:
    timeline = with_previous(
        _deduplicate_by_timestamp(versions, _TRACKED_COLUMNS),
        **_user_window_args(),
        take=_TRACKED_COLUMNS,
    )
    changes = timeline.filter(
        ~F.col("previous").eqNullSafe(F.struct(*_TRACKED_COLUMNS))
    ).drop("previous")
    return with_next(changes, **_user_window_args(), take=["created_at"]).select(
        "user_id",
        F.col("created_at").alias("valid_from"),
        F.col("next.created_at").alias("valid_to"),
        *_TRACKED_COLUMNS,
    )


def _find_country_changes(versions: DataFrame) -> DataFrame:
    country_versions = _deduplicate_by_timestamp(versions, ["country_code"])
    from_code = F.col("previous.country_code")
    to_code = F.col("country_code")
    return (
        with_previous(country_versions, **_user_window_args(), take=["country_code"])
        .filter(from_code != to_code)
        .select("user_id", from_code.alias("from_code"), to_code.alias("to_code"))
    )


def _deduplicate_by_timestamp(
    versions: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    key_cols = ["user_id", "created_at"]
    return greatest_per_key(
        versions.select(*key_cols, *tracked_cols), key_cols, tracked_cols
    )


def _user_window_args() -> dict[str, list[str] | Column]:
    """Return time-ordered per-user window arguments, bucketed by minute and day to split hot keys."""
    time_buckets = {"block": utc_minute("created_at"), "span": utc_date("created_at")}
    return {"keys": ["user_id"], "order": ["created_at"], **time_buckets}
