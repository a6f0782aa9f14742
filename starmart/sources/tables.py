"""File-based tables stored as versioned directories.

Plain files cannot be updated in place, so every write is a regular Spark write to a new directory,
``version=<number>-<label>``. Readers see only versions committed with a ``_SUCCESS`` marker. This
makes writes atomic and lets a job read the table it overwrites. Nothing is ever deleted;
``unused_folders`` lists what can be cleaned up. Concurrent writers to a table are not supported.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.functions.dates import month_label
from starmart.operators.joins import (
    BLOOM_FILTER_MAX_KEYS,
    fits_broadcast,
    prefilter_for_join,
    split_join_candidates,
)
from starmart.runtime import Scratch, literal_table
from starmart.sources.filesystem import Location

Combine = Callable[[DataFrame, DataFrame], DataFrame]

STORED_MONTH = "stored_month"

_VERSION_PREFIX = "version="
_SUCCESS_MARKER = "_SUCCESS"
# Label of a version that supersedes all earlier versions.
_FULL = "full"


@dataclass(frozen=True)
class Table:
    """A table that is fully overwritten on each write.

    Until the first overwrite, it contains the rows of ``seed``, which are read in place.
    """

    location: Location
    schema: StructType
    seed: DataFrame | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    # Committed versions are immutable, so their status can be cached.
    _finished: set[str] = field(default_factory=set, init=False, repr=False)

    def exists(self) -> bool:
        return self.seed is not None or bool(self._versions())

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        return self._load(self._current())

    def read_files(self, *paths: str) -> DataFrame:
        """Read arbitrary files in the table's format, such as an edited copy of its data."""
        reader = self.location.spark.read
        return reader.load(list(paths), self.file_format, self.schema, **self.options)

    def write(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        with self._new_version(_FULL) as version_dir:
            self._save(df, version_dir)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` and yield the written rows. Commit the overwrite if the block succeeds."""
        with self._new_version(_FULL) as version_dir:
            self._save(df, version_dir)
            yield self.read_files(version_dir.path)

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self.write(self._no_rows())

    def upsert(self, changes_df: DataFrame, merge_fn: Combine) -> None:
        """Overwrite the table with ``merge_fn(existing rows, changes_df)``."""
        self.write(merge_fn(self.read(), changes_df))

    def folders(self) -> dict[str, str]:
        """Return the paths of the current version directories, keyed by label."""
        return {
            label: version_dir.path for label, version_dir in self._current().items()
        }

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted versions, which new readers ignore."""
        active_paths = {version_dir.path for version_dir in self._folders_in_use()}
        version_dirs = (self.location / name for name in self._folder_names())
        return [
            version_dir.path
            for version_dir in version_dirs
            if version_dir.path not in active_paths
        ]

    def _folder_names(self) -> list[str]:
        return [
            name
            for name in self.location.children()
            if name.startswith(_VERSION_PREFIX)
        ]

    def _versions(self) -> list[tuple[str, Location]]:
        """List committed (label, directory) pairs from the latest full version on, oldest first."""
        versions = []
        for name in reversed(self._folder_names()):
            label = name.partition("-")[2]
            version_dir = self.location / name
            if name in self._finished or (version_dir / _SUCCESS_MARKER).exists():
                self._finished.add(name)
                versions.append((label, version_dir))
                if label == _FULL:
                    break
        return versions[::-1]

    def _current(self) -> dict[str, Location]:
        """Return the latest version directory for each label."""
        return dict(self._versions())

    def _folders_in_use(self) -> Collection[Location]:
        return self._current().values()

    def _no_rows(self) -> DataFrame:
        return literal_table(self.location.spark, [], self.schema)

    def _load(self, version_dirs: Mapping[str, Location]) -> DataFrame:
        """Read ``version_dirs``, adding the seed rows unless a full version is included."""
        dfs = []
        if self.seed is not None and _FULL not in version_dirs:
            dfs.append(self.seed.to(self.schema))
        if version_dirs:
            dfs.append(
                self.read_files(
                    *[version_dir.path for version_dir in version_dirs.values()]
                )
            )
        return reduce(DataFrame.union, dfs) if dfs else self._no_rows()

    @contextmanager
    def _new_version(self, label: str) -> Iterator[Location]:
        """Yield a new version directory and commit it if the block succeeds."""
        numbers = [
            int(name[len(_VERSION_PREFIX) :].partition("-")[0])
            for name in self._folder_names()
        ]
        version_dir = (
            self.location
            / f"{_VERSION_PREFIX}{max(numbers, default=0) + 1:09d}-{label}"
        )
        yield version_dir
        (version_dir / _SUCCESS_MARKER).touch()

    def _save(self, df: DataFrame, version_dir: Location) -> None:
        self._write_files(df.to(self.schema).write, version_dir)

    def _write_files(self, writer: DataFrameWriter, version_dir: Location) -> None:
        options = {
            **self.options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        writer.save(version_dir.path, self.file_format, **options)


@dataclass(frozen=True)
class BatchTable(Table):
    """A table appended to in named batches. Rewriting a batch overwrites only that batch."""

    def batches(self) -> list[str]:
        """Return the batch names in the order they were first written."""
        return [label for label in self._current() if label != _FULL]

    def write_batch(self, batch: str, df: DataFrame) -> None:
        if batch == _FULL or not batch.replace("-", "").isalnum():
            raise ValueError(f"{batch!r} cannot name a batch")
        with self._new_version(batch) as version_dir:
            self._save(df, version_dir)

    def append(self, prefix: str, df: DataFrame) -> None:
        """Append ``df`` as the next batch named ``<prefix>-<number>``."""
        batch_count = sum(batch.startswith(f"{prefix}-") for batch in self.batches())
        self.write_batch(f"{prefix}-{batch_count + 1:06d}", df)

    def read_batch(self, batch: str) -> DataFrame:
        return self.read_files(self._current()[batch].path)

    def read_without(self, excluded_batches: Collection[str]) -> DataFrame:
        """Read the table, skipping ``excluded_batches`` without listing their files."""
        current = self._current()
        return self._load(
            {name: current[name] for name in current if name not in excluded_batches}
        )


@dataclass(frozen=True, kw_only=True)
class MergeOnReadTable(BatchTable):
    """A keyed table for frequent small upserts, where a full rewrite each time is too expensive.

    ``fold`` must reduce its input to one row per key, regardless of row order or duplicates.
    Each upsert is stored as a batch and merged at read time. The table is compacted only when the
    batches reach half the size of the base version or their count reaches ``max_batches``.
    """

    fold: Callable[[DataFrame], DataFrame]
    max_batches: int = 100

    def read(self) -> DataFrame:
        current = self._current()
        df = self._load(current)
        return df if current.keys() == {_FULL} else self.fold(df)

    def read_unfolded(self) -> DataFrame:
        """Read all stored rows unmerged, which avoids a shuffle but may return duplicate keys."""
        return super().read()

    def upsert_batch(self, batch: str, changes_df: DataFrame) -> None:
        """Idempotently merge ``changes_df`` into the table."""
        changes_df = changes_df.to(self.schema)
        if self._is_rewrite_due():
            self.write(self.fold(self.read_unfolded().union(changes_df)))
        else:
            self.write_batch(batch, self.fold(changes_df))

    def _is_rewrite_due(self) -> bool:
        sizes = {
            label: version_dir.size() for label, version_dir in self._current().items()
        }
        base_size = sizes.pop(_FULL, 0)
        return len(sizes) >= self.max_batches or 2 * sum(sizes.values()) >= base_size


@dataclass(frozen=True, kw_only=True)
class MonthPartitionedTable(Table):
    """A keyed table partitioned by the month of the non-null ``time`` column.

    A version may hold a subset of partitions; each is read from the latest version containing it.
    Rows are sorted by ``sort_by`` and then the key, so that file statistics enable data skipping.
    Without ``sort_by``, rows are not repartitioned and are sorted by key only within each file.
    """

    key: str
    time: str
    month: str
    sort_by: Sequence[str] = ()
    _months_in: dict[str, list[str]] = field(
        default_factory=dict, init=False, repr=False
    )
    _last_scan: dict[tuple, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the given ``yyyy-MM`` partitions, or all partitions by default."""
        return self.read_with_month(months).drop(self.month)

    def read_with_month(self, months: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but include the month column so that filters can prune partitions."""
        month_paths = self.month_folders()
        paths = tuple(
            path
            for month, path in month_paths.items()
            if months is None or month in months
        )
        if paths:
            return self._scan(paths)
        unpartitioned_df = self._no_rows() if self._versions() else self._load({})
        df = unpartitioned_df.withColumn(self.month, month_label(self.time))
        return df if months is None else df.filter(col(self.month).isin(list(months)))

    def month_folders(self) -> dict[str, str]:
        """Return the current partition path for each month."""
        return {
            month: f"{version_dir}/{self.month}={month}"
            for month, version_dir in self._version_by_month().items()
        }

    def locate(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the table, with its partition as ``stored_month``."""
        keys_df = self.read_with_month().select(
            self.key, col(self.month).alias(STORED_MONTH)
        )
        return df.join(prefilter_for_join(keys_df, df, self.key), self.key)

    def upsert(self, changes_df: DataFrame, merge_fn: Combine) -> None:
        """Write ``merge_fn(existing rows, changes_df)``, rewriting only the affected partitions.

        A partition is affected if it holds a changed key or an incoming row belongs to it. Finding
        these partitions reads only the key and time columns. ``changes_df`` is materialized once.
        """
        if not self.month_folders():
            super().upsert(changes_df, merge_fn)
            return
        with Scratch(self.location.spark, "changes") as scratch:
            changes_df = scratch.store(changes_df)
            matched_keys_df = scratch.store(self.locate(changes_df.select(self.key)))
            affected_df = matched_keys_df.select(STORED_MONTH, lit(1).alias("keys"))
            affected_df = affected_df.union(
                changes_df.select(month_label(self.time), lit(0))
            )
            if match_counts := dict(
                affected_df.groupBy(STORED_MONTH).sum("keys").collect()
            ):
                self._rewrite(match_counts, matched_keys_df, changes_df, merge_fn)

    def _rewrite(
        self,
        match_counts: dict[str, int],
        matched_keys_df: DataFrame,
        changes_df: DataFrame,
        merge_fn: Combine,
    ) -> None:
        """Rewrite the affected partitions.

        For large inputs, inserts and unchanged rows in the least-updated partitions skip the join.
        """
        months = match_counts.keys()
        stored_months = self.month_folders().keys()
        sorted_months = sorted(months, key=match_counts.get)
        running_totals = accumulate(map(match_counts.get, sorted_months))
        low_churn_months = [
            month
            for month, total in zip(sorted_months, running_totals)
            if total <= BLOOM_FILTER_MAX_KEYS
        ]
        target_df = self.read_with_month(months)
        unchanged_df = None
        inserts_df = changes_df.limit(0)
        if low_churn_months and not fits_broadcast(target_df):
            is_low_churn = col(self.month).isin(low_churn_months)
            keys_df = matched_keys_df.toDF(self.key, self.month)
            candidates_df, unchanged_df = split_join_candidates(
                target_df.filter(is_low_churn), keys_df.filter(is_low_churn), self.key
            )
            target_df = target_df.filter(~is_low_churn).unionByName(candidates_df)
        if not fits_broadcast(changes_df):
            changes_df, inserts_df = split_join_candidates(
                changes_df, matched_keys_df, self.key
            )
        merged_df = merge_fn(target_df.drop(self.month), changes_df).union(
            merge_fn(self._no_rows(), inserts_df)
        )
        with self._new_version(
            _FULL if months >= stored_months else "months"
        ) as version_dir:
            self._save(merged_df, version_dir, copied=unchanged_df)
            # A partition that becomes empty still needs a directory to supersede its old version.
            for month in (months & stored_months).difference(self._months(version_dir)):
                (version_dir / f"{self.month}={month}").make_folder()

    def _months(self, version_dir: Location) -> list[str]:
        prefix = f"{self.month}="
        return [
            name.removeprefix(prefix)
            for name in version_dir.children()
            if name.startswith(prefix)
        ]

    def _version_by_month(self) -> dict[str, Location]:
        latest = {}
        for _, version_dir in self._versions():
            if version_dir.path not in self._months_in:
                self._months_in[version_dir.path] = self._months(version_dir)
            latest |= dict.fromkeys(self._months_in[version_dir.path], version_dir)
        return latest

    def _folders_in_use(self) -> Collection[Location]:
        # Retain the full version even if all its partitions are superseded: it masks older ones.
        full_dirs = [
            version_dir for label, version_dir in self._versions() if label == _FULL
        ]
        return [*full_dirs, *self._version_by_month().values()]

    def _scan(self, paths: tuple[str, ...]) -> DataFrame:
        df = self._last_scan.get(paths)
        if df is None:
            schema = schemas.extend(self.schema, **{self.month: schemas.TEXT})
            reader = self.location.spark.read.schema(schema).option(
                "basePath", self.location.path
            )
            df = reader.parquet(*paths).select(*schema.names)
            self._last_scan.clear()
            self._last_scan[paths] = df
        return df

    def _save(
        self, df: DataFrame, version_dir: Location, copied: DataFrame | None = None
    ) -> None:
        """Write ``df``, plus any ``copied`` rows, which come unshuffled from their partitions."""
        with_month_df = df.to(self.schema).withColumn(
            self.month, month_label(self.time)
        )
        sort_cols = [self.month, *self.sort_by, self.key]
        # Range partitioning splits large months into non-overlapping files and groups small months.
        output_df = (
            with_month_df.repartitionByRange(*sort_cols)
            if self.sort_by
            else with_month_df
        )
        if copied is not None:
            output_df = output_df.unionByName(copied)
        writer = output_df.sortWithinPartitions(*sort_cols).write.partitionBy(
            self.month
        )
        self._write_files(writer, version_dir)
