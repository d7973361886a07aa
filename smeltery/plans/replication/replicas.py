"""Apply CDC inserts, updates and deletes. For each key, the change with the highest ``change_seq`` takes precedence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.clock import moment
from smeltery.operators.joins import bloom_semi_join
from smeltery.operators.merging import get_pending_increment
from smeltery.operators.rows import latest_per_key, latest_per_key_by_column
from smeltery.operators.running import with_preceding_max, with_rank
from smeltery.sources.layouts import IdRangePartitioning
from smeltery.sources.raw import STUDENT_FIELDS
from smeltery.sources.tables import Table, read_table_layout

# Maps each change feed to the primary key of its source table.
FEED_KEYS = {"student_changes": "student_id", "submission_changes": "submission_id"}
STUDENT_REPLICA_COLUMNS = ("student_id", "change_seq", "committed_at", *STUDENT_FIELDS)
_CHANGES_PER_SLICE = 2**18
# A replica partition is compacted to one row per key once more than this many batches have been appended to it.
MOST_UNFOLDED_BATCHES = 32


def is_delete() -> Column:
    """Return whether a change is a delete. Any other op is a full-row upsert."""
    return F.col("op") == "D"


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key, including deletes. Duplicates and arrival order do not affect the result."""
    return latest_per_key_by_column(changes, key, "change_seq")


def get_current_rows(changes: DataFrame, key: str) -> DataFrame:
    """Return the rows that result from applying all changes to an empty table."""
    return get_latest_changes(changes, key).filter(~is_delete())


def build_version_history(changes: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history of each row, with validity intervals based on commit time.

    A version is closed by the key's next change in ``change_seq`` order; ``ended_by`` is that change's op.
    A delete closes a version without opening a new one. ``version_no`` starts at 1 for each key.
    """
    deduplicated = changes.distinct().withColumn(
        "start", F.when(~is_delete(), F.col("change_seq"))
    )
    ranked = with_rank(
        deduplicated,
        [key],
        "start",
        F.expr(f"start div {_CHANGES_PER_SLICE}"),
        "version_no",
    )
    newest_first = ranked.withColumn("age", F.bitwise_not("change_seq"))
    next_change = F.struct("age", "committed_at", "op")
    return (
        with_preceding_max(
            newest_first, [key], "age", _CHANGES_PER_SLICE, next_change, "next"
        )
        .filter(~is_delete())
        .select(
            key,
            "version_no",
            "change_seq",
            F.col("committed_at").alias("valid_from"),
            F.col("next.committed_at").alias("valid_to"),
            F.col("next.op").alias("ended_by"),
            F.col("next").isNull().alias("is_current"),
            *changes.drop(key, "change_seq", "op", "committed_at", "loaded_at").columns,
        )
    )


class Replica:
    """A merge-on-read replica table for one change feed.

    Each batch only appends its latest change per key, so write cost scales with batch size, not replica size. Readers
    resolve the latest change per key, and partitions are compacted periodically. Deleted keys remain as tombstones.
    """

    def __init__(self, feed: str, table: Table):
        self.feed = feed
        self.key = FEED_KEYS[feed]
        self.table = table

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        feed: str,
        layout: IdRangePartitioning | None = None,
    ) -> "Replica":
        """Open the replica at ``path``. ``layout`` applies only to a new replica; an existing one keeps its layout."""
        return cls(
            feed,
            Table(
                spark,
                path,
                read_table_layout(spark, path)
                or layout
                or IdRangePartitioning(FEED_KEYS[feed]),
            ),
        )

    def create_if_missing(self, changes: DataFrame) -> None:
        self.table.create_if_missing(get_latest_changes(changes, self.key))

    def apply(self, changes: DataFrame, progress: dict | None = None) -> None:
        """Merge changes idempotently, regardless of arrival order."""
        self.create_if_missing(changes)
        self.table.append(self._deciding(changes), progress)
        self.table.compact(MOST_UNFOLDED_BATCHES, fold=self._deciding)

    def catch_up(self, feed: DataFrame) -> None:
        """Merge the changes loaded since the last call."""
        self.create_if_missing(feed)
        if increment := get_pending_increment(feed, self.feed, self.table):
            self.apply(feed.filter(increment.window), increment.progress)

    def live(self) -> DataFrame:
        """Return the current source rows according to the changes applied so far."""
        return get_current_rows(self.table.read(), self.key)

    def last_changes(self, keys: DataFrame) -> DataFrame:
        """Return the latest change for each given key, including deletes. Only their partitions are read."""
        return self._deciding(
            bloom_semi_join(self.table.read(self.table.partitions_of(keys)), keys)
        )

    def _deciding(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self.key, "change_seq")


def get_extract_time(extract: DataFrame) -> Column | None:
    """Return the timestamp of a full extract, or None if the extract is empty."""
    (extracted_at,) = extract.agg(F.max("extracted_at").cast("string")).first()
    return moment(extracted_at) if extracted_at else None


def resync_students(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Rebuild students from a full extract and the changes committed after it, repairing earlier gaps in the feed."""
    extract_time = get_extract_time(extract)
    later_changes = (
        changes
        if extract_time is None
        else changes.filter(F.col("committed_at") > extract_time)
    )
    history = later_changes.withColumn("from_feed", F.lit(True)).unionByName(
        extract.withColumns({"from_feed": F.lit(False), "op": F.lit("I")}),
        allowMissingColumns=True,
    )
    origin = F.when(F.col("from_feed"), "feed").otherwise("extract")
    return (
        latest_per_key(history, "student_id", "from_feed", "change_seq")
        .filter(~is_delete())
        .select("student_id", origin.alias("origin"), "change_seq", *STUDENT_FIELDS)
    )
