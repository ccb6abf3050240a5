"""The registry of crawl sources.

A source is identified by its name and URL, ignoring case and accents. That pair has never had a
unique constraint, so duplicate registrations resolve to the lowest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    regexp_count,
    sequence,
    struct,
    when,
)

from clipmill.functions.run_files import base_name
from clipmill.functions.text import build_comparison_key, matches_glob
from clipmill.operators.lineage import materialize
from clipmill.operators.lookup import lookup_join
from clipmill.operators.merge import deduplicate_by_key, flag_new
from clipmill.operators.ordered import with_surrogate_keys
from clipmill.schemas import (
    CONFIG_LOG,
    CRAWL_RUNS,
    LANDING_FILES,
    SOURCE_SETTINGS,
    STAGING_RAW,
)
from clipmill.sources.tables import Warehouse, read_table

SOURCE_KEY_COLUMNS = ["source_name", "source_url"]
DEFAULT_FILE_PATTERN = "*.json"

# Steps of a crawl attempt that run before source registration.
STEPS_BEFORE_REGISTRY = ("Init", "Connect Database")


def reached_registry() -> Column:
    """Return whether a crawl attempt got far enough to register its source."""
    return col("failed_step").isNull() | ~col("failed_step").isin(
        *STEPS_BEFORE_REGISTRY
    )


def get_source_ids(registry: DataFrame) -> DataFrame:
    """Return the lowest ``id_config``, active or not, and ``registrations`` count per ``source``."""
    return (
        registry.dropna(subset=SOURCE_KEY_COLUMNS)
        .groupBy(_normalized_source_key())
        .agg(F.min("id_config").alias("id_config"), count("*").alias("registrations"))
    )


def with_source_id(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the source's ``id_config`` to each crawl attempt, or null if it cannot be resolved.

    Key normalization is expensive, so it runs once per distinct spelling rather than per attempt.
    """
    raw_key = struct(*SOURCE_KEY_COLUMNS).alias("spelling")
    variants = (
        runs.select(*SOURCE_KEY_COLUMNS)
        .distinct()
        .select(raw_key, _normalized_source_key())
    )
    matched = variants.join(get_source_ids(registry), "source")
    source_ids = materialize(matched.select("spelling", "id_config"))
    runs = runs.withColumn("spelling", when(reached_registry(), raw_key))
    return lookup_join(runs, {"spelling": source_ids}, spread_by="attempt_id").drop(
        "spelling"
    )


def register_new_sources(warehouse: Warehouse, runs: DataFrame) -> None:
    """Insert new sources with their first attempt's settings. Existing sources are never updated."""
    table = warehouse[CONFIG_LOG]
    registry = table.read()
    attempts = runs.filter(reached_registry()).select("attempt_id", *SOURCE_SETTINGS)
    variants = _keep_first_attempts(attempts, SOURCE_KEY_COLUMNS).select(
        "*", _normalized_source_key()
    )
    sources = _keep_first_attempts(variants, ["source"])
    new_sources = materialize(
        sources.join(get_source_ids(registry), "source", "left_anti").drop("source")
    )
    if not new_sources.isEmpty():
        table.append(
            with_surrogate_keys(new_sources, registry, "id_config", ["attempt_id"])
        )


def resolve_source_variants(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each source spelling in ``runs`` with its resolved id, or null if unregistered."""
    return (
        runs.groupBy(*SOURCE_KEY_COLUMNS)
        .agg(count("*").alias("attempts"))
        .select("*", _normalized_source_key())
        .join(get_source_ids(registry), "source", "left")
        .drop("source")
        .fillna(0, "registrations")
    )


def filter_active_sources(registry: DataFrame) -> DataFrame:
    return registry.filter("is_active")


def with_matching_sources(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the number of active ``sources`` that match each file, and their lowest id."""
    rules = (
        _get_file_rules(registry)
        .groupBy("rule")
        .agg(count("*").alias("sources"), F.min("id_config").alias("id_config"))
    )
    matches = (
        lookup_join(
            _match_files_to_rules(files.select("file_path"), registry),
            {"rule": rules},
            "file_path",
        )
        .groupBy("file_path")
        .agg(F.sum("sources").alias("sources"), F.min("id_config").alias("id_config"))
    )
    return files.join(matches, "file_path", "left").fillna(0, "sources")


def compute_source_backlog(
    registry: DataFrame, files: DataFrame, staging: DataFrame
) -> DataFrame:
    """Summarize each active source's landing files and its backlog of files not yet staged.

    ``files`` must have ``file_path``, ``size`` and ``modified_at`` columns.
    """
    staged = staging.select("file_path", lit(True).alias("staged")).distinct()
    is_pending = col("staged").isNull()
    totals = (
        _match_files_to_rules(
            files.distinct().join(staged, "file_path", "left"), registry
        )
        .groupBy("rule")
        .agg(
            count("*").alias("files"),
            count_if(is_pending).alias("waiting_files"),
            F.sum(when(is_pending, col("size"))).alias("waiting_bytes"),
            F.min(when(is_pending, col("modified_at"))).alias("oldest_waiting"),
        )
    )
    return (
        _get_file_rules(registry)
        .join(totals, "rule", "left")
        .drop("rule")
        .fillna(0, ["files", "waiting_files", "waiting_bytes"])
    )


def _get_file_rules(registry: DataFrame) -> DataFrame:
    """Return each active source with its ``rule``: a folder and a file name pattern."""
    pattern = coalesce("file_pattern", lit(DEFAULT_FILE_PATTERN))
    rule = struct(col("file_path").alias("folder"), pattern.alias("pattern"))
    return filter_active_sources(registry).select(
        "id_config", "source_name", rule.alias("rule")
    )


def _match_files_to_rules(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per file and distinct matching ``rule``.

    Each path is exploded into its ancestor folders, which turns a prefix match into an equi-join.
    """
    path = col("file_path")
    rules_by_folder = _get_file_rules(registry).groupBy("rule.folder")
    patterns = rules_by_folder.agg(collect_set("rule.pattern").alias("patterns"))
    file_ancestors = (
        files.filter(path.contains("/"))
        .withColumn("depth", explode(sequence(lit(1), regexp_count(path, lit("/")))))
        .withColumn("folder", expr("substring_index(file_path, '/', depth)"))
    )
    return (
        lookup_join(
            file_ancestors, {"folder": patterns}, spread_by="file_path", how="inner"
        )
        .withColumn("pattern", explode("patterns"))
        .filter(matches_glob(base_name(path), col("pattern")))
        .select(*files.columns, struct("folder", "pattern").alias("rule"))
    )


def _keep_first_attempts(attempts: DataFrame, keys: list[str]) -> DataFrame:
    return deduplicate_by_key(
        attempts, keys, ["attempt_id"], keep_first=attempts.drop(*keys).columns
    )


def _normalized_source_key() -> Column:
    return struct(
        *(build_comparison_key(col(name)).alias(name) for name in SOURCE_KEY_COLUMNS)
    ).alias("source")


def register_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new sources from all crawl attempts and return the updated registry."""
    warehouse = Warehouse.scratch(spark, data_dir, CONFIG_LOG)
    before = warehouse[CONFIG_LOG].read()
    register_new_sources(warehouse, read_table(spark, data_dir, CRAWL_RUNS))
    return flag_new(before, warehouse[CONFIG_LOG].read(), "id_config")


def source_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every crawled source to find spelling variants and duplicate registrations."""
    runs = read_table(spark, data_dir, CRAWL_RUNS)
    return resolve_source_variants(runs, read_table(spark, data_dir, CONFIG_LOG))


def active_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each active source's backlog of landing files that are not yet staged."""
    files = read_table(spark, data_dir, LANDING_FILES)
    return compute_source_backlog(
        read_table(spark, data_dir, CONFIG_LOG),
        files.select(
            "file_path", octet_length("file_text").alias("size"), "modified_at"
        ),
        read_table(spark, data_dir, STAGING_RAW),
    )
