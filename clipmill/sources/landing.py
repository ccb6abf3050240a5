"""Read and write the landing folder, which holds one JSON array file per crawl run.

Tasks split each file into its raw array elements, and the JVM validates each element. Files are
never fully loaded into memory, and numeric literals keep their original formatting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_json,
    lit,
    posexplode_outer,
    size,
    to_json,
)

from clipmill.functions.documents import (
    STRICT_SYNTAX,
    evaluate_once,
    is_valid_json,
    with_json_fields,
)
from clipmill.operators.lineage import materialize_and_measure
from clipmill.schemas import LANDING_FILES, TEXT
from clipmill.session import parallelism
from clipmill.sources import file_tasks, files, folders
from clipmill.sources.tables import read_table

JSON_ARRAY = file_tasks.Framing(b"[", b",\n", b"]")

# Files above this size are split into parts of roughly this size and parsed in parallel.
PART_BYTES_SETTING = "spark.clipmill.landingPartBytes"
DEFAULT_PART_BYTES = 4 << 20

# Minimum input size per read task, and the estimated cost of opening a file, in bytes.
MIN_TASK_BYTES = 4 << 20
OPEN_COST_BYTES = 16 << 10


class LandingFiles:
    """Reader for listed files of any size, from any writer. Results keep the listing's columns."""

    def __init__(self, listing_df: DataFrame, root: str) -> None:
        spark = listing_df.sparkSession
        read_cost = F.sum(col("size") + OPEN_COST_BYTES)
        self._root = root
        self._part_bytes = int(
            spark.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES))
        )
        self._is_large = col("size") > self._part_bytes
        self._listing, self.count, self._large_files, num_tasks = (
            materialize_and_measure(
                listing_df,
                count("*"),
                count_if(self._is_large),
                ceil(read_cost / MIN_TASK_BYTES),
            )
        )
        self._tasks = min(num_tasks or 1, parallelism(spark))

    def parts(self) -> DataFrame:
        """Split the files into parts: unvalidated binary ``elements`` starting at ``first_pos``."""

        def read_parts(df: DataFrame) -> DataFrame:
            reader = partial(file_tasks.array_parts, part_bytes=self._part_bytes)
            return files.read_files(
                df, self._root, reader, file_tasks.PARTS_SCHEMA, self._tasks
            )

        small_files_df = read_parts(self._listing.filter(~self._is_large))
        if not self._large_files:
            return small_files_df
        return small_files_df.union(
            read_parts(self._listing.filter(self._is_large)).repartition(
                "file_path", "first_pos"
            )
        )

    def checked(self) -> DataFrame:
        """Validate each file, returning ``is_array`` and its ``records`` and ``objects`` counts."""
        all_valid = (
            f"forall(elements, text -> is_valid_utf8(text) AND {is_valid_json('text')})"
        )
        object_count = size(
            F.filter("elements", lambda element: element.startswith("{"))
        )
        return (
            self.parts()
            .withColumn("elements", col("elements").cast("array<string>"))
            .withColumn("is_array", evaluate_once(all_valid))
            .groupBy(*self._listing.columns)
            .agg(
                bool_and("is_array").alias("is_array"),
                F.sum(size("elements")).alias("records"),
                F.sum(object_count).alias("objects"),
            )
        )

    def elements(self, array_files_df: DataFrame) -> DataFrame:
        """Read ``ELEMENTS_SCHEMA`` rows from files that ``checked`` reported as valid arrays."""
        reader = file_tasks.checked_elements
        schema = file_tasks.ELEMENTS_SCHEMA
        return files.read_files(array_files_df, self._root, reader, schema, self._tasks)

    def texts(self, files_df: DataFrame) -> DataFrame:
        """Read the ``content`` of the given files in 1 MiB chunks, numbered by ``piece``."""
        reader = file_tasks.text_pieces
        schema = file_tasks.TEXTS_SCHEMA
        return files.read_files(files_df, self._root, reader, schema, self._tasks)


def write_arrays(items_df: DataFrame, root: str, order_by: Sequence[str]) -> None:
    """Write the ``item`` structs of each ``file_path`` as one UTF-8 JSON array, preserving nulls.

    A file whose only ``item`` is null becomes ``[]``. See also ``files.write_records``.
    """
    record = coalesce(to_json("item", {"ignoreNullFields": "false"}), lit(""))
    files.write_records(items_df, root, record, order_by, JSON_ARRAY)


def read_arrays(spark: SparkSession, root: str, item_type: str) -> DataFrame:
    """Read the output of ``write_arrays`` as ``file_path``, ``place`` and ``item``.

    ``place`` orders the items within a file. An empty array yields one row with a null item.
    """
    parts_df = LandingFiles(files.list_files(spark, root), root).parts()
    return parts_df.select(
        "file_path", "first_pos", posexplode_outer("elements")
    ).select(
        "file_path",
        expr("first_pos + pos AS place"),
        from_json(col("col").cast(TEXT), item_type, STRICT_SYNTAX).alias("item"),
    )


def read_typed(
    spark: SparkSession, root: str, fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return ``file_path``, ``pos`` and the declared ``fields`` for each object in each file.

    Corrupt files yield no rows.
    """
    landing_files = LandingFiles(files.list_files(spark, root), root)
    elements = landing_files.elements(landing_files.checked().filter("is_array"))
    objects = elements.filter(col("content").startswith("{")).select(
        "file_path", "pos", "content"
    )
    return with_json_fields(objects, "content", fields)


def restore_archive(spark: SparkSession, data_dir: str) -> str:
    """Unpack the ``landing_files`` table into a new landing folder, and return its root."""
    root = folders.new_scratch_folder(spark, "landing")
    files.write_files(read_table(spark, data_dir, LANDING_FILES), root)
    return root
