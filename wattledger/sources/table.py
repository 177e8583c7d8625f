"""Append, overwrite and merge operations for a managed Parquet table.

Parquet has no MERGE, so a merge is a join followed by a rewrite of partitions with replaced rows.
The new data is written once to a new directory, which is recorded in a table property. The catalog
then drops the old files and is pointed at the new ones. While the property is set, `read` uses the
new directory and the next write completes the switch, so an interrupted rewrite leaves either all
old rows or all new rows. Concurrent writers to the same table are not supported.
"""

import json
import math
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import and_, or_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    create_map,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    struct,
    timestamp_micros,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)

from wattledger.event import ddl
from wattledger.operators import joins
from wattledger.scratch import ScratchFolder, staged
from wattledger.sources.tables import TableSpec

TARGET_FILE_BYTES = 128 * 1024**2

# Partition values as strings. An unpartitioned table has the single partition `_UNPARTITIONED`.
# Null and empty values share `_DEFAULT_PARTITION`, which reads as empty in a string column.
Partitions = Collection[str]
_UNPARTITIONED = ""
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PENDING_PROPERTY = "wattledger.pending_switch"
_OLD_PARTITION = "_old_partition"
_OLD_VERSION = "_old_version"
_MAX_KEY_RANGES = 64
_MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 16


@dataclass(frozen=True)
class MergeResult:
    """An upsert's result: inserted or updated rows (`changes`) and overwritten rows (`replaced`).

    `rows` is the full table after the upsert. Affected `partitions` that are not `rewritten`
    receive only inserts.
    """

    changes: DataFrame
    replaced: DataFrame
    rows: DataFrame
    partitions: Partitions
    rewritten: Partitions


class _PartitionSwitch(NamedTuple):
    """A pending switch from the `outdated` partitions to the new `folders` under `path`."""

    path: str
    folders: dict[str, str]
    outdated: list[str]
    is_cleared: bool = False


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.split("=", 1)[1])


def _quote_sql_string(text: str) -> str:
    """Quote a SQL string literal. Spark misorders `?` parameters if a command has more than a few."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def _create_concurrent_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer whose tasks write several partitions at once to avoid a sort and spill.

    This is only available as a session setting. A user-provided value is preserved. The setting is
    never unset, because that would break a write that another thread has already planned with it.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_CONCURRENT_WRITERS_CONF, None) is None:
        conf.set(_MAX_CONCURRENT_WRITERS_CONF, _MAX_CONCURRENT_WRITERS)
    return df.write


class Table:
    """A managed table in the session catalog."""

    def __init__(self, spark: SparkSession, name: str, spec: TableSpec) -> None:
        self._spark = spark
        self._column = spec.partition_column
        self.name = name
        self.spec = spec

    def create(self) -> None:
        """Create the table if it does not exist."""
        partition_clause = f"PARTITIONED BY ({self._column})" if self._column else ""
        definition = f"({ddl(self.spec.columns)}) USING parquet {partition_clause}"
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} {definition}")

    def drop(self) -> None:
        """Drop the table with its data, if it exists."""
        if self._spark.catalog.tableExists(self.name):
            self._spark.sql(f"DROP TABLE {self.name}")

    def partitioned_by(self) -> str | None:
        """Return the partition column registered in the catalog, if any."""
        return next(iter(self._description().get("partition_columns", ())), None)

    def partitions(self) -> set[str]:
        """Return the partition values from catalog metadata, without reading any data."""
        partition_rows = self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = {_parse_partition_value(row.partition) for row in partition_rows}
        switch = self._pending_switch()
        return (
            values.difference(switch.outdated).union(switch.folders)
            if switch
            else values
        )

    def is_in(self, partitions: Partitions) -> Column:
        """Return a predicate that matches rows in any of `partitions`."""
        if self._column is None or not partitions:
            return lit(bool(partitions))
        named_values = [value for value in partitions if value != _DEFAULT_PARTITION]
        dtype = self.spec.columns[self._column]
        is_named = col(self._column).isin(
            [lit(value).cast(dtype) for value in named_values]
        )
        is_default = self._partition_text() == _DEFAULT_PARTITION
        return is_named | is_default if _DEFAULT_PARTITION in partitions else is_named

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to `partitions`."""
        df = self._restored(self._catalog_rows())
        if switch := self._pending_switch():
            df = df.filter(~self.is_in(switch.outdated)).union(
                self._read_copy(switch.path)
            )
        return df if partitions is None else df.filter(self.is_in(partitions))

    def read_latest_date(self) -> DataFrame:
        """Read the latest date partition, identified without a table scan."""
        dates = self.partitions() - {_DEFAULT_PARTITION}
        # Sort numerically, because bad producer data can have signed or five-digit years.
        sorted_dates = sorted(
            dates, key=lambda date: [int(part) for part in date.rsplit("-", 2)]
        )
        return self.read(sorted_dates[-1:])

    def read_stream(self, max_files_per_batch: int = 1_000) -> DataFrame:
        """Stream a partitioned table in bounded micro-batches. Rewritten rows are redelivered."""
        if self._column is None:
            raise ValueError(
                f"{self.name} moves when it is rewritten, so no stream can follow it."
            )
        # Rewritten partitions are nested one level deeper, which breaks partition discovery.
        options = {
            "maxFilesPerTrigger": max_files_per_batch,
            "recursiveFileLookup": True,
        }
        reader = self._spark.readStream.schema(ddl(self.spec.columns)).options(
            **options
        )
        value = regexp_extract(
            "_metadata.file_path", f"/{self._column}=([^/]*)/[^/]*$", 1
        )
        # The value was escaped once for the directory name and again for the file URL.
        for _ in range(2):
            value = url_decode(F.replace(value, lit("+"), lit("%2B")))
        value = nullif(value, lit(_DEFAULT_PARTITION)).cast(
            self.spec.columns[self._column]
        )
        stream_df = reader.parquet(self._description()["location"])
        return self._restored(stream_df.withColumn(self._column, value))

    def read_near(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the existing rows that could match a row of `df` on `keys`.

        The bounds of the incoming keys become a filter that prunes partitions and Parquet row
        groups, so a batch of recent offsets or dates does not require a full table scan.
        """
        bounds = self._key_bounds(df, keys)
        return self.read().filter(lit(False) if bounds is None else bounds)

    def file_sizes(self, partitions: Partitions | None = None) -> DataFrame:
        """Count non-empty `files` and their `bytes` by `partition_value` (null if unpartitioned)."""
        self.recover()
        df = self._catalog_rows().filter(
            lit(True) if partitions is None else self.is_in(partitions)
        )
        files_df = df.select(
            self.partition_value(), "_metadata.file_path", "_metadata.file_size"
        )
        aggregations = count("*").alias("files"), F.sum("file_size").alias("bytes")
        return files_df.distinct().groupBy("partition_value").agg(*aggregations)

    def partition_value(self) -> Column:
        """Return the partition value as a string column for reporting; null if unpartitioned."""
        text = (
            concat_ws("", col(self._column).cast("string"))
            if self._column
            else lit(None)
        )
        return text.cast("string").alias("partition_value")

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplication."""
        self.bulk_load(self._clustered(df))

    def bulk_load(self, df: DataFrame) -> None:
        """Append rows without a shuffle, for input that is already clustered by partition."""
        self.recover()
        self._insert(df)

    def append_row(self, values: dict[str, object]) -> None:
        """Append one row of literals, such as an entry in a run log."""
        df = self._spark.range(1, numPartitions=1)
        self.bulk_load(
            df.withColumns({name: lit(value) for name, value in values.items()})
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Insert one row for each new key. Existing rows are never updated."""
        self.recover()
        # Cast first: the Bloom filter compares hashes, which only match for identical types.
        keys, df = self.spec.keys, self._conformed(df)
        if self._column and not self.partitions():
            self._insert(self._clustered(df.dropDuplicates(list(keys))))
        elif (bounds := self._key_bounds(df, keys)) is not None:
            existing_df = joins.bloom_filter(self.read().filter(bounds), df, keys)
            self._insert(self._clustered(joins.rows_to_insert(existing_df, df, keys)))

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        is_clustered: bool = False,
    ) -> None:
        """Overwrite a derived table, or the given partitions of it, with `df`.

        Partitions that receive no rows are dropped. A full overwrite also recreates the table if
        its schema differs from the spec. Set `is_clustered` to skip the shuffle when each input
        task already holds only a few partitions.
        """
        if (
            partitions is None
            and dict(self._spark.table(self.name).dtypes) != self.spec.columns
        ):
            self.drop()
            self.create()
        self.recover()
        if partitions is None:
            partitions = self.partitions() if self._column else [_UNPARTITIONED]
        df = self._conformed(df) if is_clustered else self._clustered(df)
        with self._rewriting(df, partitions):
            pass

    def compact(
        self, partitions: Partitions | None = None, file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact small files to a target size of `file_bytes`, in all or the given partitions.

        Partitions at or below their target file count are skipped.
        """
        if partitions is not None and self._column is None:
            raise ValueError(f"{self.name} has no partitions to choose from.")
        fallback_partition = _DEFAULT_PARTITION if self._column else _UNPARTITIONED
        target_counts = {
            value or fallback_partition: target_count
            for value, num_files, size in self.file_sizes(partitions).collect()
            if num_files > (target_count := math.ceil(size / file_bytes))
        }
        if target_counts:
            num_files = create_map(*map(lit, chain(*target_counts.items())))[
                self._partition_text()
            ]
            file_number = pmod(
                xxhash64(*(self.spec.keys or list(self.spec.columns)[:3])), num_files
            )
            compacted_df = self.read(target_counts).repartition(
                self._partition_text(), file_number
            )
            with self._rewriting(compacted_df, target_counts):
                pass

    def upsert(self, df: DataFrame, version: Column | None = None) -> None:
        """Update existing rows that match `df` by key, and insert the unmatched rows of `df`.

        With `version`, an existing row is replaced only by a row with a greater version. In a
        partitioned table, unchanged rows do not trigger a write.
        """
        self.recover()
        if self._column and not self.partitions():
            self.append(df)
            return
        with self.upserting(df, version):
            pass

    @contextmanager
    def upserting(
        self, df: DataFrame, version: Column | None = None
    ) -> Iterator[MergeResult]:
        """Like `upsert`, but yield the result first and commit it if the `with` block succeeds.

        Refresh downstream tables inside the block, so that a retry after a failure can still
        identify the original partitions of rows that move between partitions.
        """
        self.recover()
        keys = self.spec.keys
        with ExitStack() as stack:
            changes_df = updates_df = stack.enter_context(staged(self._conformed(df)))
            affected = rewritten = {_UNPARTITIONED}
            if self._column or version is not None:
                upserts_df = self._winners(changes_df, version, stack)
                changes_df = upserts_df.drop(_OLD_PARTITION)
                updates_df = upserts_df.filter(col(_OLD_PARTITION).isNotNull())
                moves = (
                    upserts_df.select(_OLD_PARTITION, self._partition_text())
                    .distinct()
                    .collect()
                )
                # A moved row's old and new partitions must be rewritten in the same switch.
                rewritten = {
                    value for move in moves if move[0] is not None for value in move
                }
                affected = rewritten | {new_partition for _, new_partition in moves}

            existing_df = self.read()
            appended_df = changes_df.filter(~self.is_in(rewritten))
            result_df = existing_df.filter(~self.is_in(rewritten)).union(appended_df)
            replaced_df = outdated_df = existing_df.filter(self.is_in(rewritten))
            if rewritten:
                # Retained rows are already clustered, so they can be copied without a shuffle.
                replaced_df, in_place_df, shuffled_df = joins.split_by_keys(
                    outdated_df, updates_df, keys
                )
                unclustered_df = shuffled_df.union(
                    changes_df.filter(self.is_in(rewritten))
                )
                merged_df = self._conformed(in_place_df).union(
                    self._clustered(unclustered_df)
                    if self._column
                    else self._conformed(unclustered_df)
                )
                result_df = result_df.union(
                    stack.enter_context(self._rewriting(merged_df, rewritten))
                )
            yield MergeResult(
                changes_df, replaced_df, result_df, sorted(affected), sorted(rewritten)
            )
            if affected - rewritten:
                self._insert(self._clustered(appended_df))

    def recover(self) -> None:
        """Complete any pending partition switch, such as one left by an interrupted run."""
        if (switch := self._pending_switch()) is None:
            return
        if not switch.is_cleared:
            self._clear(switch.outdated)
            # Record progress: clearing again after the next step would drop the new files too.
            self._note(switch._replace(is_cleared=True))
        self._adopt(switch)
        self._alter(f"UNSET TBLPROPERTIES ('{_PENDING_PROPERTY}')")

    def _winners(
        self, df: DataFrame, version: Column | None, stack: ExitStack
    ) -> DataFrame:
        """Return new, newer or changed rows, each with the partition of any row it replaces."""
        keys = self.spec.keys
        existing_df = self.read()
        in_scope = self.is_in(self._partitions_of(df))
        id_columns = [*keys, self._partition_text().alias(_OLD_PARTITION)]
        new_version = struct(*self.spec.columns) if version is None else version
        candidates_df = existing_df.filter(in_scope).select(
            *id_columns, new_version.alias(_OLD_VERSION)
        )
        if self._column not in keys:
            # Rows in other partitions cannot be identical, so they need no full-row comparison.
            version_columns = [] if version is None else [version.alias(_OLD_VERSION)]
            candidates_df = joins.union_all(
                candidates_df,
                existing_df.filter(~in_scope).select(*id_columns, *version_columns),
            )
        matched_df = stack.enter_context(staged(joins.look_up(candidates_df, df, keys)))

        old_version = col(_OLD_VERSION)
        is_changed = coalesce(
            (
                new_version != old_version
                if version is None
                else new_version > old_version
            ),
            lit(True),
        )
        return stack.enter_context(
            staged(
                joins.join_null_safe(df, matched_df, keys, "left")
                .filter(is_changed)
                .drop(old_version)
            )
        )

    def _key_bounds(self, df: DataFrame, keys: Sequence[str]) -> Column | None:
        """Return a range predicate covering all keys in `df`, or None if `df` is empty."""
        range_keys = [key for key in keys if key != self._column]
        # Collect timestamps as epoch microseconds to avoid conversion to Python's local time zone.
        timestamp_keys = {
            key for key in range_keys if self.spec.columns[key] == "timestamp"
        }

        def agg_min_max(key: str) -> Column:
            value = unix_micros(key) if key in timestamp_keys else col(key)
            return array(F.min(value), F.max(value)).alias(key)

        def is_in_range(key: str, bounds: list) -> Column:
            low, high = (
                timestamp_micros(lit(v)) if key in timestamp_keys else v for v in bounds
            )
            return col(key).between(low, high) | col(key).isNull()

        def build_predicate(group: Row) -> Column:
            in_scope = (
                self.is_in(group.partitions) if self._column in keys else lit(True)
            )
            return reduce(
                and_, [is_in_range(key, group[key]) for key in range_keys], in_scope
            )

        # Key ranges diverge across partitions, and as strings the offsets 99 and 100 span nearly
        # all others. Use one range per partition and digit count, up to `_MAX_KEY_RANGES` buckets.
        digits = [length("stream_offset")] if "stream_offset" in keys else []
        bucket = pmod(xxhash64(self._partition_text(), *digits), _MAX_KEY_RANGES)
        partitions = collect_set(self._partition_text()).alias("partitions")
        groups = (
            df.groupBy(bucket, *digits)
            .agg(partitions, *map(agg_min_max, range_keys))
            .collect()
        )
        return reduce(or_, map(build_predicate, groups)) if groups else None

    @contextmanager
    def _rewriting(self, df: DataFrame, outdated: Partitions) -> Iterator[DataFrame]:
        """Write `df` to a new directory, yield the copy, and replace `outdated` on success."""
        table_path = self._description()["location"].rstrip("/")
        output_dir = ScratchFolder(
            self._spark,
            self.spec.name,
            table_path if self._column else table_path.rsplit("/", 1)[0],
        )
        try:
            _create_concurrent_writer(df).parquet(
                output_dir.path, partitionBy=self._column
            )
            yield self._read_copy(output_dir.path)
        except BaseException:
            output_dir.remove()
            raise
        folders = {
            _parse_partition_value(name): name
            for name in output_dir.subfolders()
            if "=" in name
        }
        self._note(
            _PartitionSwitch(output_dir.path, folders, sorted({*outdated, *folders}))
        )
        self.recover()

    def _partition_clause(self, value: str) -> str:
        literal = "null" if value == _DEFAULT_PARTITION else _quote_sql_string(value)
        return f"PARTITION ({self._column} = {literal})"

    def _clear(self, partitions: Partitions) -> None:
        if self._column is None:
            self._spark.sql(f"TRUNCATE TABLE {self.name}")
        elif partitions:
            self._alter(
                f"DROP IF EXISTS {', '.join(map(self._partition_clause, partitions))}"
            )

    def _adopt(self, switch: _PartitionSwitch) -> None:
        if self._column is None:
            self._alter(f"SET LOCATION {_quote_sql_string(switch.path)}")
        elif switch.folders:
            clauses = [
                f"{self._partition_clause(value)} LOCATION {_quote_sql_string(f'{switch.path}/{name}')}"
                for value, name in switch.folders.items()
            ]
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def _note(self, switch: _PartitionSwitch) -> None:
        self._alter(
            f"SET TBLPROPERTIES ('{_PENDING_PROPERTY}' = {_quote_sql_string(json.dumps(switch))})"
        )

    def _pending_switch(self) -> _PartitionSwitch | None:
        properties = dict(self._spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        switch_json = properties.get(_PENDING_PROPERTY)
        return _PartitionSwitch(*json.loads(switch_json)) if switch_json else None

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _description(self) -> dict:
        ((metadata_json,),) = self._spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).collect()
        return json.loads(metadata_json)

    def _catalog_rows(self) -> DataFrame:
        # Streams and other applications write from other sessions, leaving this one's cache stale.
        self._spark.catalog.refreshTable(self.name)
        return self._spark.table(self.name)

    def _read_copy(self, path: str) -> DataFrame:
        return self._restored(
            self._spark.read.schema(ddl(self.spec.columns)).parquet(path)
        )

    def _restored(self, df: DataFrame) -> DataFrame:
        def build_expr(name: str, dtype: str) -> str:
            is_string_partition = name == self._column and dtype == "string"
            return f"coalesce({name}, '') AS {name}" if is_string_partition else name

        return df.selectExpr(
            *[build_expr(*definition) for definition in self.spec.columns.items()]
        )

    def _insert(self, df: DataFrame) -> None:
        # `insertInto` matches columns by position, and the catalog keeps the partition column last.
        ordered_columns = sorted(
            self.spec.columns, key=lambda name: name == self._column
        )
        _create_concurrent_writer(df.selectExpr(*ordered_columns)).insertInto(self.name)

    def _conformed(self, df: DataFrame) -> DataFrame:
        columns = self.spec.columns.items()
        return df.selectExpr(
            *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns]
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table schema and rebalance it so each task writes to few partitions.

        Adaptive query execution splits large partitions across tasks and coalesces small ones.
        """
        return self._conformed(df).hint("rebalance", *filter(None, [self._column]))

    def _partition_text(self) -> Column:
        if self._column is None:
            return lit(_UNPARTITIONED)
        text = col(self._column).cast("string")
        return when(text != "", text).otherwise(_DEFAULT_PARTITION)

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return {
            value for (value,) in df.select(self._partition_text()).distinct().collect()
        }
