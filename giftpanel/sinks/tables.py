"""Parquet tables with atomic commits and snapshot isolation for readers.

Spark's overwrite mode clears a table before writing, and plain Parquet has no ``MERGE``. Instead, rows
are written to a new directory under ``data/``, and a small entry under ``_commits/`` then lists the
directories that make up the table. Data directories are immutable, so a DataFrame read before a commit
continues to see the same snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from giftpanel.errors import NotPublishedError
from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.key_ranges import build_key_range_filter
from giftpanel.operators.ranking import get_latest_rows
from giftpanel.runtime.journal import Journal
from giftpanel.runtime.paths import SharedPath
from giftpanel.schemas import LONG, conform_to_schema, create_empty_df
from giftpanel.sinks.parts import write_partitioned

Position = int | str


class Table:
    """A fixed-schema table that supports full overwrites and appends.

    Writes may include an input ``position``, such as a batch ID. A write at or before the table's
    committed position has already been applied and is skipped, which makes replays idempotent.

    Tables used for batch lookups are range-partitioned by ``sort_by`` for data skipping; see :meth:`read_near`.
    """

    MAX_FOLDERS = 64
    ROWS_PER_RANGE = 500_000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._commits = Journal(SharedPath(spark, f"{path}/_commits"))

    def exists(self) -> bool:
        return self._commits.latest()[0] > 0

    def position(self) -> Position | None:
        """Return the last committed input position, if any."""
        return self._commits.latest()[1].get("position")

    def has_applied(self, position: Position | None) -> bool:
        committed_position = self.position()
        return (
            position is not None
            and committed_position is not None
            and position <= committed_position
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(self._commits.latest(), data=[])

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if nothing has been committed."""
        return self._scan(self._commits.latest()[1].get("data", []), self.schema)

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read only the key ranges that may match ``lookup_df`` on the first ``sort_by`` column."""
        return self.read().filter(self._is_near(lookup_df))

    def clear(self, position: Position) -> None:
        """Truncate the table unless ``position`` has already been applied."""
        if not self.has_applied(position):
            self._commit((self._commits.latest()[0], {}), data=[], position=position)

    def stage(self, df: DataFrame, expected_rows: int = 0) -> str:
        """Write ``df`` without committing it and return the directory name to publish.

        A sorted table uses ``expected_rows`` to create enough range partitions for each to be sorted in memory.
        """
        return self._write(
            conform_to_schema(df, self.schema), self._partition_by, expected_rows
        )

    def read_staged(self, *dir_names: str) -> DataFrame:
        """Read the named staged directories, whether or not they have been published."""
        return self._scan(dir_names, self.schema)

    def publish(
        self, dir_name: str, attached_dirs: Sequence[str] | None = None
    ) -> None:
        """Commit staged rows as the table's full contents, along with any ``attached_dirs`` they reference."""
        self._commit(
            (self._commits.latest()[0], {}), data=[dir_name], attached=attached_dirs
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        self.publish(self.stage(df))
        return self.read()

    def append(
        self, df: DataFrame, position: Position | None = None, expected_rows: int = 0
    ) -> None:
        """Append rows to an unpartitioned table."""
        if not self.has_applied(position):
            self.append_staged([self.stage(df, expected_rows)], position)

    def append_staged(
        self, dir_names: Sequence[str], position: Position | None = None
    ) -> None:
        """Like :meth:`append`, but for rows that are already staged."""
        if self._partition_by:
            raise ValueError("a partitioned table can only be replaced")
        base_commit = self._commits.latest()
        if self.has_applied(position):
            return
        dir_names = [*base_commit[1].get("data", []), *dir_names]
        if len(dir_names) > self.MAX_FOLDERS:
            # Streams append indefinitely, so periodically compact the smaller directories.
            dirs_by_size = sorted(dir_names, key=self._size, reverse=True)
            n_retained = self.MAX_FOLDERS // 2
            dir_names = [
                *dirs_by_size[:n_retained],
                self.stage(self.read_staged(*dirs_by_size[n_retained:])),
            ]
        self._commit(base_commit, data=dir_names, position=position)

    def _is_near(self, lookup_df: DataFrame) -> Column:
        can_skip = self._sort_by and self._commits.latest()[1].get("data")
        return (
            build_key_range_filter(lookup_df, self._sort_by[0])
            if can_skip
            else F.lit(True)
        )

    def _folder(self, dir_name: str) -> str:
        return f"{self.path}/data/{dir_name}"

    def _size(self, *dir_names: str) -> int:
        return sum(
            SharedPath(self.spark, self._folder(dir_name)).size()
            for dir_name in dir_names
        )

    def _write(
        self, df: DataFrame, partition_by: Sequence[str] = (), expected_rows: int = 0
    ) -> str:
        dir_name = uuid4().hex
        if self._sort_by:
            # Salt with a row hash so that a hot key can span multiple range partitions.
            range_keys = [*self._sort_by, F.xxhash64(*df.columns)]
            n_ranges = expected_rows // self.ROWS_PER_RANGE + 1
            exceeds_default = n_ranges > int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            df = (
                df.repartitionByRange(n_ranges, *range_keys)
                if exceeds_default
                else df.repartitionByRange(*range_keys)
            )
            df = df.sortWithinPartitions(*self._sort_by)
        df.write.partitionBy(*partition_by).parquet(self._folder(dir_name))
        return dir_name

    def _scan(self, dir_names: Sequence[str], schema: StructType) -> DataFrame:
        if not dir_names:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*map(self._folder, dir_names))
            .select(*schema.names)
        )

    def _commit(self, base_commit: tuple[int, dict], **updates: object) -> None:
        version, entry = base_commit
        non_null_updates = {
            key: value for key, value in updates.items() if value is not None
        }
        self._commits.add(
            entry | non_null_updates | {"schema": self.schema.simpleString()},
            after=version,
        )


class KeyedTable(Table):
    """A merge-on-read table with upserts and deletes by key, at a cost proportional to the size of the change.

    An upsert writes only the changed rows. On read, the latest change for a key supersedes its earlier
    rows. A key may have multiple rows, and key matching is null-safe.
    """

    MAX_CHANGE_SETS = 16
    REWRITE_AT_SHARE = 0.25

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        is_sorted: bool = False,
    ):
        super().__init__(spark, path, schema, sort_by=keys if is_sorted else ())
        self.keys = list(keys)
        self._change_schema = StructType(
            [
                *schema,
                StructField("_commit", LONG),
                StructField("_deleted", BooleanType()),
            ]
        )

    def read(self) -> DataFrame:
        return self._resolve(lambda df: df)

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows whose key occurs in ``lookup_df``. A sorted table scans only the relevant key ranges."""
        keys_df = lookup_df.select(*self.keys).distinct()
        range_filter = self._is_near(lookup_df)
        return self._resolve(
            lambda df: null_safe_join(
                df.filter(range_filter), keys_df, self.keys, "left_semi"
            )
        )

    def merge(self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Union ``df`` with the existing rows for its keys, apply ``merge_fn`` and upsert the result."""
        self.upsert(
            merge_fn(
                conform_to_schema(df, self.schema).unionByName(self.read_matching(df))
            )
        )

    def upsert(
        self,
        df: DataFrame,
        position: Position | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Write the rows in ``df``, replacing all existing rows with the same keys.

        Rows matching ``delete_where`` are tombstones: their key is deleted unless it has other rows in ``df``.
        """
        version, entry = base_commit = self._commits.latest()
        if self.has_applied(position):
            return
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        if not entry.get("data"):
            self._commit(
                base_commit,
                data=[self.stage(df.filter(~is_deleted))],
                position=position,
            )
            return
        changes_df = df.withColumns(
            {"_commit": F.lit(version + 1).cast(LONG), "_deleted": is_deleted}
        )
        change_dirs = [
            *entry.get("changes", []),
            self._write(conform_to_schema(changes_df, self._change_schema)),
        ]
        self._commit(base_commit, changes=change_dirs, position=position)
        if len(change_dirs) >= self.MAX_CHANGE_SETS:
            self._compact()

    def _resolve(self, filter_keys: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply the change sets to the base data for the keys selected by ``filter_keys``."""
        entry = self._commits.latest()[1]
        base_df = filter_keys(self._scan(entry.get("data", []), self.schema))
        if not entry.get("changes"):
            return base_df
        changes_df = filter_keys(self._scan(entry["changes"], self._change_schema))
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.keys).distinct(), self.keys, "left_anti"
        )
        latest_df = (
            self._newest(changes_df) if len(entry["changes"]) > 1 else changes_df
        )
        return unchanged_df.unionByName(
            latest_df.filter(~F.col("_deleted")).select(*self.schema.names)
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        """Return the rows from the latest commit for each changed key."""
        return get_latest_rows(changes_df, self.keys, "_commit")

    def _compact(self) -> None:
        """Compact change sets to keep reads fast, or rewrite the table if they are large relative to the base data."""
        _, entry = base_commit = self._commits.latest()
        if self._size(*entry["changes"]) >= self.REWRITE_AT_SHARE * self._size(
            *entry["data"]
        ):
            self._commit(base_commit, data=[self.stage(self.read())], changes=[])
        else:
            changes_df = self._scan(entry["changes"], self._change_schema)
            self._commit(base_commit, changes=[self._write(self._newest(changes_df))])


def overwrite_accepted_and_rejected(
    df: DataFrame, is_rejected: Column, accepted: Table, rejected: Table
) -> None:
    """Overwrite both tables in a single pass over ``df``, which must contain the columns of both."""
    for table in (accepted, rejected):
        conform_to_schema(df, table.schema)
    dir_name = uuid4().hex
    staging_dir = SharedPath(accepted.spark, accepted._folder(dir_name))
    write_partitioned(
        df.withColumn("rejected", is_rejected.eqNullSafe(True)),
        "rejected",
        2,
        str(staging_dir),
    )
    for partition in ("rejected=true", "rejected=false"):
        (staging_dir / partition).make_folder()
    # Object stores rename by copying, so leave the larger, accepted partition in place.
    (staging_dir / "rejected=true").move_to(
        SharedPath(rejected.spark, rejected._folder(dir_name))
    )
    rejected.publish(dir_name)
    accepted.publish(f"{dir_name}/rejected=false")


def find_unreferenced_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data directories that the latest commit does not reference: old versions and uncommitted writes.

    Nothing is deleted, because only an operator knows whether a reader or unfinished run still needs them.
    """
    table_dir = SharedPath(spark, path)
    version, entry = Journal(table_dir / "_commits").latest()
    if not version:
        raise NotPublishedError(f"{path} is not a published table")
    referenced = {
        name.partition("/")[0]
        for kind in ("data", "changes", "attached")
        for name in entry.get(kind, [])
    }
    return [
        f"{table_dir}/data/{name}"
        for name in (table_dir / "data").entry_names()
        if name not in referenced
    ]
