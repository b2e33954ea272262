"""Incrementally update stored totals from new records and amendments, without a full recompute."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftpanel.functions.money import coalesce_zero, total
from giftpanel.functions.periods import is_in_time_range
from giftpanel.operators.joins import null_safe_join
from giftpanel.plans.amendments.merge import (
    DECISION_SCHEMA,
    get_latest_amendments,
    is_withdrawal,
)
from giftpanel.plans.cleaning import clean_records
from giftpanel.register import CONTRIBUTION_HEADERS
from giftpanel.runtime.journal import Journal
from giftpanel.runtime.paths import SharedPath
from giftpanel.runtime.workspace import materialise, resolve_project_dir, scratch_scope
from giftpanel.schemas import (
    AMENDMENTS_SCHEMA,
    AMOUNT,
    LONG,
    PANEL_KEY_TYPES,
    PANEL_KEYS,
    RECORDS_SCHEMA,
    TEXT,
    TOTAL,
    build_schema,
)
from giftpanel.sinks.tables import KeyedTable, Position, Table
from giftpanel.sources.inputs import Inputs
from giftpanel.sources.listing import FILE_LISTING_SCHEMA, list_files, read_listed_files

INCREMENT_CUTOFFS = (date(2019, 10, 1), date(2019, 11, 1))

# ``n_amounts`` distinguishes a cell whose amounts sum to zero from one with no non-null amounts left.
_MEASURES = {"n_records": LONG, "n_amounts": LONG, "amount": TOTAL}
_FEED_SCHEMAS = {
    "contribution_records": RECORDS_SCHEMA,
    "contribution_amendments": AMENDMENTS_SCHEMA,
}


class AmendedTotals:
    """Stored counts and sums of the amended records, grouped by a subset of the panel keys.

    Two narrow state tables allow superseded values to be retracted: one holds what each filed row added to
    the totals, the other each record's latest amendment. The totals and these tables are committed in that order
    and each tracks its position, so an interrupted or replayed increment is applied exactly once.
    """

    def __init__(self, spark: SparkSession, base_dir: str, keys: Sequence[str]):
        self._keys = list(keys)
        self._fields = [*keys, "amount"]
        key_types = {key: PANEL_KEY_TYPES[key] for key in keys}
        record_schema = build_schema(record_id=LONG, **key_types, amount=AMOUNT)
        self._totals = KeyedTable(
            spark, f"{base_dir}/totals", build_schema(**key_types, **_MEASURES), keys
        )
        self._filed = Table(
            spark, f"{base_dir}/filed", record_schema, sort_by=["record_id"]
        )
        amendment_schema = StructType([*record_schema, *DECISION_SCHEMA])
        self._decided = KeyedTable(
            spark,
            f"{base_dir}/decided",
            amendment_schema,
            ["record_id"],
            is_sorted=True,
        )

    def read(self) -> DataFrame:
        """Return the keys, ``n_records`` and ``amount``, which is null for cells with no parseable amounts."""
        amount = F.when(F.col("n_amounts") > 0, F.col("amount")).alias("amount")
        return self._totals.read().select(*self._keys, "n_records", amount)

    def clear(self, position: Position) -> None:
        """Truncate the totals and both state tables."""
        for table in (self._totals, self._filed, self._decided):
            table.clear(position)

    def rests_on(self, records: DataFrame, amendments: DataFrame) -> bool:
        """Return whether the inputs still contain every row that the totals were built from."""
        sources = ((self._filed, records), (self._decided, amendments))
        return all(
            table.read().exceptAll(clean_records(df, *table.schema.names)).isEmpty()
            for table, df in sources
        )

    def apply(
        self,
        amendments: DataFrame,
        position: Position,
        records: DataFrame | None = None,
    ) -> None:
        """Apply one increment of raw amendments and optional records, rewriting only the affected cells."""
        self._apply(
            amendments,
            position,
            (
                None
                if records is None
                else clean_records(records, "record_id", *self._fields)
            ),
        )

    def apply_unseen(
        self, amendments: DataFrame, position: Position, records: DataFrame
    ) -> None:
        """Like :meth:`apply`, but for a full snapshot that includes all previously applied rows."""
        self._apply(
            amendments,
            position,
            clean_records(records, "record_id", *self._fields).exceptAll(
                self._filed.read()
            ),
        )

    @scratch_scope()
    def _apply(
        self, amendments: DataFrame, position: Position, new_records: DataFrame | None
    ) -> None:
        if self._decided.has_applied(position):
            return
        staged = [] if new_records is None else [self._filed.stage(new_records)]
        latest_amendments = materialise(self._new_verdicts(amendments))
        cells = self._updated_cells(
            self._movements(self._filed.read_staged(*staged), latest_amendments)
        )
        self._totals.upsert(cells, position, delete_where=F.col("n_records") == 0)
        self._filed.append_staged(staged, position)
        self._decided.upsert(latest_amendments, position)

    def _new_verdicts(self, amendments: DataFrame) -> DataFrame:
        """Return the amendments that become a record's latest, with any superseded amendment in ``overrules``."""
        columns = [*DECISION_SCHEMA.names, *self._fields]
        incoming = get_latest_amendments(
            clean_records(amendments, "record_id", *columns), self._fields
        )
        existing = self._decided.read_matching(amendments).select(
            "record_id", F.struct(*columns).alias("overrules")
        )
        joined = incoming.join(existing, "record_id", "left")
        is_newer = F.struct("amended_at", "amendment_id") > F.struct(
            "overrules.amended_at", "overrules.amendment_id"
        )
        return joined.filter(F.col("overrules").isNull() | is_newer)

    def _movements(
        self, new_records: DataFrame, latest_amendments: DataFrame
    ) -> DataFrame:
        """Return the rows to add to the totals (``sign`` 1) and to retract from them (``sign`` -1)."""
        amended_ids = (
            self._decided.read_near(new_records)
            .select("record_id")
            .union(latest_amendments.select("record_id"))
        )
        newly_amended_ids = latest_amendments.filter(
            F.col("overrules").isNull()
        ).select("record_id")
        superseded = latest_amendments.filter(F.col("overrules").isNotNull()).select(
            "overrules.*"
        )
        is_active = ~is_withdrawal(F.col("change_kind"))
        deltas = [
            (null_safe_join(new_records, amended_ids, ["record_id"], "left_anti"), 1),
            (latest_amendments.filter(is_active), 1),
            (
                null_safe_join(
                    self._filed.read_near(newly_amended_ids),
                    newly_amended_ids,
                    ["record_id"],
                    "left_semi",
                ),
                -1,
            ),
            (superseded.filter(is_active), -1),
        ]
        return reduce(
            DataFrame.union,
            (
                df.select(*self._fields, F.lit(sign).alias("sign"))
                for df, sign in deltas
            ),
        )

    def _updated_cells(self, deltas: DataFrame) -> DataFrame:
        sign, amount = F.col("sign"), F.col("amount")
        cell_deltas = deltas.groupBy(*self._keys).agg(
            F.sum(sign).alias("more_n_records"),
            F.sum(F.when(amount.isNotNull(), sign).otherwise(0)).alias(
                "more_n_amounts"
            ),
            coalesce_zero(total(F.when(sign > 0, amount).otherwise(-amount))).alias(
                "more_amount"
            ),
        )
        updated_measures = (
            (F.coalesce(name, F.lit(0)) + F.col(f"more_{name}"))
            .cast(data_type)
            .alias(name)
            for name, data_type in _MEASURES.items()
        )
        return null_safe_join(
            cell_deltas, self._totals.read(), self._keys, "left"
        ).select(*self._keys, *updated_measures)


class FileTrackedTotals:
    """Amended totals kept in sync with the record and amendment input files.

    Rows arrive months late and out of order, so progress is tracked by processed files, not an event-time watermark.
    New files are applied incrementally. If a file was rewritten, the input is diffed against the applied rows: new
    rows are added, and any missing row triggers a full rebuild.
    """

    def __init__(self, spark: SparkSession, base_dir: str, keys: Sequence[str]):
        self._spark = spark
        self._totals = AmendedTotals(spark, base_dir, keys)
        self._listings = Table(
            spark,
            f"{base_dir}/applied_files",
            StructType([*FILE_LISTING_SCHEMA, *build_schema(feed=TEXT)]),
        )
        self._runs = Journal(SharedPath(spark, f"{base_dir}/_runs"))

    def catch_up(self, inputs: Inputs, cutoffs: Sequence[date] = ()) -> DataFrame:
        """Apply all unprocessed input and return the totals. A full build is split into increments at ``cutoffs``."""
        feed_listings = (
            list_files(self._spark, inputs.path(name)).withColumn("feed", F.lit(name))
            for name in _FEED_SCHEMAS
        )
        files = reduce(DataFrame.union, feed_listings)
        last_run = self._runs.latest()[1]
        applied_files = self._listings.read_staged(*last_run.get("files", []))
        if last_run and applied_files.exceptAll(files).isEmpty():
            self._finish_run()
            if files.exceptAll(applied_files).isEmpty():
                return self._totals.read()
            run = {"method": "add", "skipped_files": last_run["files"]}
        elif last_run.get("finished") and self._totals.rests_on(*_read_feeds(files)):
            run = {"method": "compare"}
        else:
            run = {
                "method": "build",
                "cuts": [cutoff.isoformat() for cutoff in sorted(cutoffs)],
            }
        self._runs.add(
            run | {"files": [self._listings.stage(files)]}, after=self._runs.latest()[0]
        )
        self._finish_run()
        return self._totals.read()

    @scratch_scope()
    def _finish_run(self) -> None:
        """Execute or resume the latest recorded run. Its increments have fixed positions, so retries are idempotent."""
        run_number, run = self._runs.latest()
        if run.get("finished"):
            return
        files, skipped_files = (
            self._listings.read_staged(*run.get(key, []))
            for key in ("files", "skipped_files")
        )
        records, amendments = _read_feeds(files.exceptAll(skipped_files))
        if run["method"] == "build":
            self._totals.clear(f"run {run_number:010d}")
        apply_increment = (
            self._totals.apply_unseen
            if run["method"] == "compare"
            else self._totals.apply
        )
        for step, time_range in enumerate(
            pairwise([None, *map(date.fromisoformat, run.get("cuts", [])), None])
        ):
            if step == 1:
                # Parquet scans cannot push down TIMESTAMP_NTZ filters, so unstaged increments would each scan all history.
                records = _stage_raw_columns(
                    _filter_time_range(records, "filed_at", time_range[0], None),
                    "filed_at",
                )
                amendments = _stage_raw_columns(
                    _filter_time_range(amendments, "amended_at", time_range[0], None),
                    *DECISION_SCHEMA.names,
                )
            position = f"run {run_number:010d} step {step:05d}"
            apply_increment(
                _filter_time_range(amendments, "amended_at", *time_range),
                position,
                _filter_time_range(records, "filed_at", *time_range),
            )
        self._runs.add(run | {"finished": True}, after=run_number)


def _read_feeds(files: DataFrame) -> list[DataFrame]:
    return [
        read_listed_files(files.filter(F.col("feed") == name), schema)
        for name, schema in _FEED_SCHEMAS.items()
    ]


def _filter_time_range(
    df: DataFrame, timestamp_col: str, start: date | None, end: date | None
) -> DataFrame:
    """Filter rows to a time range. Rows with a null timestamp belong to the final, open-ended range."""
    return df.filter(
        is_in_time_range(F.col(timestamp_col), start, end)
        | (F.col(timestamp_col).isNull() & F.lit(end is None))
    )


def _stage_raw_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialise the raw columns needed for the totals, plus ``extra_cols``."""
    return materialise(df.select("record_id", *CONTRIBUTION_HEADERS, *extra_cols))


def panel_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    project_dir: str | None = None,
    cutoffs: Sequence[date] = INCREMENT_CUTOFFS,
) -> DataFrame:
    """Refresh the stored amended panel up to each of ``cutoffs`` in turn, then to the end of the input.

    Reruns on the same project directory apply only newly arrived data, regardless of its event time.
    """
    panel = FileTrackedTotals(
        spark, f"{resolve_project_dir(spark, project_dir)}/amended_panel", PANEL_KEYS
    )
    return panel.catch_up(Inputs(spark, data_dir), cutoffs).withColumnRenamed(
        "amount", "monetary_amount"
    )
