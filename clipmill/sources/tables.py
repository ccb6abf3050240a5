"""Parquet tables with atomic commits and snapshot reads.

Spark cannot safely overwrite a folder that it is reading, and a plain append exposes its files one
at a time. Each write therefore goes to a new, numbered folder under the table, and is committed
only once Spark writes its success marker there. Nothing is modified or deleted in place, so a
DataFrame remains a snapshot of the table at read time. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from clipmill.operators import merge
from clipmill.operators.lineage import materialize
from clipmill.operators.lookup import fits_broadcast
from clipmill.schemas import TableSpec, ddl
from clipmill.sources import folders

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"
REPLACE_PARTITIONS = "partitions"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Maximum number of rows (two longs each) in the bitmap that ``read_distinct`` broadcasts.
BITMAP_WORDS = 1 << 22


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(ddl(spec.columns)).parquet(
        f"{data_dir}/{spec.name}.parquet"
    )


def read_distinct(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read and deduplicate a table, assuming that rows with the same key are identical.

    For a large table, duplicate keys are found by reading only the key columns. If they fit in a
    broadcast, duplicates are dropped during the scan without shuffling wide rows. Otherwise, a
    bounded bitmap of their hashes limits the shuffle to candidate duplicates.
    """
    df = read_table(spark, data_dir, spec)
    key_cols = list(spec.key)
    if fits_broadcast(df):
        return df.distinct()
    with_row_id = df.withColumn(
        "place", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    duplicate_keys = materialize(
        with_row_id.groupBy(*key_cols)
        .agg(F.min("place").alias("kept"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    if fits_broadcast(duplicate_keys):
        joined = with_row_id.join(broadcast(duplicate_keys), key_cols, "left")
        return joined.filter("kept IS NULL OR kept = place").select(*spec.columns)

    word_index = pmod(xxhash64(*key_cols), lit(BITMAP_WORDS)).alias("word")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), F.hash(*key_cols))
    bitmap = duplicate_keys.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined = df.select("*", word_index).join(broadcast(bitmap), "word", "left")
    in_bitmap = zeroifnull("bits").bitwiseAND(bit_mask) != 0
    unique, candidates = (
        joined.filter(c).select(*spec.columns) for c in (~in_bitmap, in_bitmap)
    )
    return unique.union(candidates.distinct())


class Commit(NamedTuple):
    """Metadata for one table write, encoded in its folder name."""

    number: int
    mode: str
    label: str

    @classmethod
    def from_folder(cls, name: str) -> Commit:
        number, mode, label = name.removeprefix("write=").split("-", 2)
        return cls(int(number), mode, label)

    @property
    def folder(self) -> str:
        return f"write={self.number:09d}-{self.mode}-{self.label}"


class Table:
    """A table at ``path``. The rows of ``base`` precede all commits and are read in place.

    Writes with a ``label`` are idempotent: a write is skipped if its label is already committed.
    This makes it safe to retry a job or micro-batch that stopped between two writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        base: DataFrame | None = None,
        on_write: Callable[[Table], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._base = base
        self._on_write = on_write

    def exists(self) -> bool:
        """Return whether the table has a base or at least one completed commit."""
        return self._base is not None or bool(self._finished())

    def labels(self) -> list[str]:
        """Return the labels of all completed commits, oldest first."""
        return [commit.label for commit in self._finished() if commit.label]

    def read(
        self, without: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally excluding the commit labelled ``without``.

        ``keys`` filters rows before upserts are merged, so other rows are not shuffled.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df if keys is None else df.join(keys, list(self.spec.key), "left_semi")
            )

        df = (
            None
            if self._base is None
            else filter_by_keys(self.spec.conform(self._base))
        )
        for mode, group in groupby(self._live(without), lambda write: write.mode):
            commits = list(group)
            df = self._apply(df, mode, commits, filter_by_keys(self._scan(commits)))
        return self.spec.conform(self.spark.range(1).limit(0)) if df is None else df

    def touched_by(self, changes_df: DataFrame) -> DataFrame:
        """Return current rows with the keys in ``changes_df``, scanning only their partitions."""
        partition_col = self.spec.partition_by
        (partitions,) = changes_df.agg(collect_set(partition_col)).first()
        keys = changes_df.select(*self.spec.key).distinct()
        return self.read(keys=keys).filter(col(partition_col).isin(partitions))

    def as_sql(self, table_name: str) -> str:
        """Return the SQL equivalent of ``read`` for a table partitioned by commit folder."""
        spec, commits = self.spec, self._live()
        names = ", ".join(
            f"'{commit.folder.removeprefix('write=')}'" for commit in commits
        )
        source = f"{table_name} WHERE write IN ({names or 'NULL'}) AND {self._unreplaced(commits)}"
        if all(commit.mode != UPSERT for commit in commits):
            return f"SELECT {', '.join(spec.columns)} FROM {source}"
        agg_exprs = {column: f"max_by({column}, write)" for column in spec.columns}
        agg_exprs |= {column: f"min_by({column}, write)" for column in spec.keep_first}
        columns = (
            c if c in spec.key else f"{expr} AS {c}" for c, expr in agg_exprs.items()
        )
        return (
            f"SELECT {', '.join(columns)} FROM {source} GROUP BY {', '.join(spec.key)}"
        )

    def keys(self) -> DataFrame:
        """Return the keys of all current rows without merging upserts. May contain duplicates."""
        commits = self._live()
        if not commits or any(commit.mode == REPLACE_PARTITIONS for commit in commits):
            return self.read().select(*self.spec.key)
        committed_keys = self._scan(commits).select(*self.spec.key)
        if self._base is None or commits[0].mode == REPLACE:
            return committed_keys
        return committed_keys.union(self._base.select(*self.spec.key))

    def read_batch(self, label: str) -> DataFrame:
        """Read only the rows committed with this label."""
        commits = [commit for commit in self._finished() if commit.label == label]
        return self._scan(commits).drop("write")

    def append(self, df: DataFrame, label: str = "") -> None:
        self._write(df, APPEND, label)

    def lacking(self, df: DataFrame, serials: DataFrame | None = None) -> DataFrame:
        """Return rows whose serial key is not in the table; see ``merge.drop_existing_rows``."""
        (key_col,) = self.spec.key
        return (
            merge.drop_existing_rows(df, self.keys(), key_col, serials)
            if self.exists()
            else df
        )

    def replace(self, df: DataFrame, label: str = "") -> None:
        self._write(df, REPLACE, label)

    def replace_partitions(self, df: DataFrame, label: str = "") -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._write(df, REPLACE_PARTITIONS, label)

    def upsert(
        self, df: DataFrame, order_by: Sequence[str] = (), label: str = ""
    ) -> None:
        """Upsert ``df`` on the table's key. Pass ``order_by`` if it may contain duplicate keys.

        Only the changes are stored, so the cost scales with the batch. They are merged on read
        until ``compact`` rewrites the table.
        """
        if order_by:
            df = merge.deduplicate_by_key(
                df, self.spec.key, order_by, self.spec.keep_first
            )
        self._write(df, UPSERT if self.exists() else REPLACE, label)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single commit, so readers open fewer files."""
        self.replace(self.read())

    def superseded_folders(self) -> list[str]:
        """List folders for retention cleanup: those that no new reader or resumed job needs."""
        last_label = next(reversed(self.labels()), None)
        required_commits = {*self._live(), *self._live(without=last_label)}
        return [
            f"{self.path}/{commit.folder}"
            for commit in self._finished()
            if commit not in required_commits and commit.label != last_label
        ]

    def dead_folders(self) -> list[str]:
        """List all folders outside the current snapshot, including incomplete writes."""
        live = set(self._live())
        return [
            f"{self.path}/{commit.folder}"
            for commit in self._started()
            if commit not in live
        ]

    def _write(self, df: DataFrame, mode: str, label: str) -> None:
        if label and label in self.labels():
            return
        commit_number = (
            max((commit.number for commit in self._started()), default=0) + 1
        )
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        df = self.spec.conform(df)
        if self.spec.sort_by and mode == UPSERT:
            df = df.sortWithinPartitions(*partition_cols, *self.spec.sort_by)
        elif self.spec.sort_by:
            # Range partitioning spreads a skewed day or author over files with disjoint ranges.
            sort_cols = [*partition_cols, *self.spec.sort_by]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        elif partition_cols:
            df = df.hint("rebalance", *partition_cols)
        write_options = (
            {"compression": self.spec.compression} if self.spec.compression else {}
        )
        (
            df.write.partitionBy(*partition_cols)
            .options(**write_options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{self.path}/{Commit(commit_number, mode, label).folder}")
        )
        if self._on_write:
            self._on_write(self)

    def _started(self) -> list[Commit]:
        return list(
            map(
                Commit.from_folder, folders.glob_paths(self.spark, self.path, "write=*")
            )
        )

    def _finished(self) -> list[Commit]:
        markers = folders.glob_paths(self.spark, self.path, "write=*/_SUCCESS")
        return [Commit.from_folder(marker.partition("/")[0]) for marker in markers]

    def _live(self, without: str | None = None) -> list[Commit]:
        commits = [commit for commit in self._finished() if commit.label != without]
        min_number = max(
            (commit.number for commit in commits if commit.mode == REPLACE), default=0
        )
        return [commit for commit in commits if commit.number >= min_number]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        columns = {**self.spec.stored_columns, "write": "string"}
        return (
            self.spark.read.schema(ddl(columns))
            .option("basePath", self.path)
            .parquet(*(f"{self.path}/{commit.folder}" for commit in commits))
            .selectExpr(*columns)
        )

    def _apply(
        self,
        df: DataFrame | None,
        mode: str,
        commits: Sequence[Commit],
        new_df: DataFrame,
    ) -> DataFrame:
        """Apply ``new_df``, the rows of consecutive commits with the same mode, to ``df``."""
        if mode == UPSERT:
            key_cols = self.spec.key
            keep_first = self.spec.keep_first
            changes_df = (
                merge.deduplicate_by_key(new_df, key_cols, ["write"], keep_first)
                if commits[1:]
                else new_df
            )
            return merge.upsert(df, changes_df, key_cols, keep_first)
        if mode == REPLACE_PARTITIONS:
            df = (
                None if df is None else df.filter(self._unreplaced(commits, write="''"))
            )
            new_df = new_df.filter(self._unreplaced(commits))
        new_df = new_df.drop("write")
        return new_df if df is None or mode == REPLACE else df.unionByName(new_df)

    def _unreplaced(self, commits: Sequence[Commit], write: str = "write") -> str:
        """Build a SQL predicate excluding rows whose partition ``commits`` later overwrote."""
        overwrites = {
            commit.folder for commit in commits if commit.mode == REPLACE_PARTITIONS
        }
        partition_col = self.spec.partition_by
        pattern = f"write=*-{REPLACE_PARTITIONS}-*/{partition_col}=*"
        paths = folders.glob_paths(self.spark, self.path, pattern) if overwrites else []
        latest = {
            part: f
            for f, part in (path.split("/") for path in paths)
            if f in overwrites
        }
        if not latest:
            return "true"
        cases = " ".join(
            f"WHEN '{part}' THEN '{folder}'" for part, folder in latest.items()
        )
        part = f"'{partition_col}=' || coalesce(string({partition_col}), '{NULL_PARTITION}')"
        return f"'write=' || {write} >= CASE {part} {cases} ELSE '' END"


class Warehouse:
    """A collection of tables under one root folder.

    ``base`` maps table names to their initial rows. ``on_write`` is called with a table after
    each write to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Mapping[str, DataFrame] | None = None,
        on_write: Callable[[Table], None] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self._base = base or {}
        self._on_write = on_write

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str = "", *base_specs: TableSpec
    ) -> Warehouse:
        """Create a warehouse in the shared folder, seeding ``base_specs`` from ``data_dir``."""
        base = {spec.name: read_table(spark, data_dir, spec) for spec in base_specs}
        return cls(spark, folders.new_scratch_folder(spark, "warehouse"), base)

    def __getitem__(self, spec: TableSpec) -> Table:
        base = self._base.get(spec.name)
        return Table(self.spark, self.path(spec.name), spec, base, self._on_write)

    def path(self, name: str) -> str:
        """Return the storage path of the named table, model or checkpoint."""
        return f"{self.root}/{name}"
