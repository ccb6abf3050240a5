"""Explicit schemas for the crawler's payload and every table. Schemas are never inferred.

All timestamps are ``timestamp_ntz`` values in UTC.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

TEXT = "string"
INT = "int"
LONG = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"

UTC_NOW = "convert_timezone('UTC', localtimestamp())"

# Codec for the tables that store full JSON documents, which are by far the largest.
DOCUMENT_COMPRESSION = "zstd"

# Cumulative counts of likes, shares, plays, comments and saves. They can decrease, so the current
# value is the latest one rather than the maximum. They must not be summed over time.
COUNTERS = ("digg_count", "share_count", "play_count", "comment_count", "collect_count")
COUNTER_COLUMNS = dict.fromkeys(COUNTERS, LONG)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key, merge behaviour and storage layout.

    ``keep_first`` lists the columns that an upsert sets on insert only. ``defaults`` holds SQL
    expressions for columns that a write omits. ``lineage`` columns are added by this library's
    jobs and are null in externally written rows. ``compression`` overrides the session's Parquet
    codec.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    keep_first: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    lineage: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.lineage}

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this table's schema. Missing columns get defaults; nulls are preserved."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else self.defaults.get(name, 'NULL')} AS {dtype})"
                f" AS {name}"
                for name, dtype in self.stored_columns.items()
            )
        )


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def struct_of(**fields: str) -> str:
    return (
        "struct<"
        + ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
        + ">"
    )


def array_of(element_type: str) -> str:
    return f"array<{element_type}>"


PAYLOAD = dict(
    id=TEXT,
    text_content=TEXT,
    text_language=TEXT,
    create_time=LONG,
    create_time_iso=TEXT,
    is_ad=BOOLEAN,
    author_meta=struct_of(
        id=TEXT,
        name=TEXT,
        profile_url=TEXT,
        nick_name=TEXT,
        verified=BOOLEAN,
        signature=TEXT,
        bio_link=TEXT,
        original_avatar_url=TEXT,
        avatar=TEXT,
        private_account=BOOLEAN,
        following=LONG,
        friends=LONG,
        fans=LONG,
        heart=LONG,
        video=LONG,
        digg=LONG,
    ),
    music_meta=struct_of(
        music_id=TEXT,
        music_name=TEXT,
        music_author=TEXT,
        music_album=TEXT,
        music_original=BOOLEAN,
        play_url=TEXT,
        cover_medium_url=TEXT,
        original_cover_medium_url=TEXT,
    ),
    location_meta=struct_of(
        address=TEXT,
        city=TEXT,
        city_code=TEXT,
        country_code=TEXT,
        location_name=TEXT,
        location_id=TEXT,
    ),
    web_video_url=TEXT,
    media_urls=array_of(TEXT),
    video_meta=struct_of(
        height=INT,
        width=INT,
        duration=INT,
        cover_url=TEXT,
        original_cover_url=TEXT,
        definition=TEXT,
        format=TEXT,
        subtitle_links=array_of(
            struct_of(
                language=TEXT,
                download_link=TEXT,
                platform_link=TEXT,
                source=TEXT,
                source_unabbreviated=TEXT,
                version=TEXT,
            )
        ),
    ),
    **COUNTER_COLUMNS,
    mentions=array_of(TEXT),
    detailed_mentions=array_of(
        struct_of(id=TEXT, name=TEXT, nick_name=TEXT, profile_url=TEXT)
    ),
    hashtags=array_of(struct_of(name=TEXT)),
    effect_stickers=array_of(
        struct_of(sticker_id=TEXT, name=TEXT, sticker_stats=struct_of(use_count=LONG))
    ),
    is_slideshow=BOOLEAN,
    is_pinned=BOOLEAN,
    is_sponsored=BOOLEAN,
    search_input=TEXT,
    search_hashtag=struct_of(views=LONG, name=TEXT),
)

# Payload fields whose JSON key is not the camelCase form of their name.
IRREGULAR_JSON_KEYS = {
    "text_content": "text",
    "create_time_iso": "createTimeISO",
    "sticker_id": "ID",
    "search_input": "input",
}


def json_key(field_name: str) -> str:
    """Return the JSON key that the scraper uses for a payload field."""
    first, *rest = field_name.split("_")
    return IRREGULAR_JSON_KEYS.get(
        field_name, first + "".join(word.title() for word in rest)
    )


# The payload schema with JSON key names. Casting between the two schemas renames all nested fields.
JSON_PAYLOAD = {
    json_key(name): re.sub(r"\w+(?=:)", lambda match: json_key(match[0]), dtype)
    for name, dtype in PAYLOAD.items()
}

# Raw crawler output.

SOURCE_SETTINGS = dict(
    source_name=TEXT,
    source_url=TEXT,
    api_endpoint=TEXT,
    file_path=TEXT,
    file_pattern=TEXT,
    date_format=TEXT,
    schedule_time=TEXT,
)
CRAWL_RUNS = TableSpec(
    "crawl_runs",
    dict(
        attempt_id=LONG,
        run_id=TEXT,
        dataset_id=TEXT,
        device_id=TEXT,
        started_at=TIMESTAMP,
        finished_at=TIMESTAMP,
        **SOURCE_SETTINGS,
        search_tags=array_of(TEXT),
        results_per_page=INT,
        failed_step=TEXT,
        error_text=TEXT,
    ),
    key=("attempt_id",),
)
# Items and files can be delivered more than once. Rows with the same key are exact duplicates.
CRAWL_ITEMS = TableSpec(
    "crawl_items",
    dict(seq=LONG, attempt_id=LONG, pos=INT, fetched_at=TIMESTAMP, **PAYLOAD),
    key=("seq",),
)
LANDING_FILES = TableSpec(
    "landing_files",
    dict(file_path=TEXT, modified_at=TIMESTAMP, file_text=TEXT),
    key=("file_path",),
)

# The source registry and the run log.

CONFIG_LOG = TableSpec(
    "config_log",
    dict(id_config=LONG, **SOURCE_SETTINGS, is_active=BOOLEAN),
    key=("id_config",),
    defaults=dict(is_active="true"),
)
CONTROL_LOG = TableSpec(
    "control_log",
    dict(
        id=LONG,
        id_config=LONG,
        file_name=TEXT,
        status=TEXT,
        extract_time=TIMESTAMP,
        total_record=INT,
        error_message=TEXT,
        created_at=TIMESTAMP,
        update_at=TIMESTAMP,
    ),
    key=("id",),
    defaults=dict(created_at=UTC_NOW, update_at=UTC_NOW),
)

# Staged documents and the current-state tables derived from them.

STAGING_RAW = TableSpec(
    "staging_raw",
    dict(
        id=LONG,
        device_id=TEXT,
        fetched_at=TIMESTAMP,
        run_id=TEXT,
        raw_json=TEXT,
        file_path=TEXT,
        processed=BOOLEAN,
    ),
    key=("id",),
    defaults=dict(fetched_at=UTC_NOW, processed="false"),
    lineage=dict(pos=INT),
    compression=DOCUMENT_COMPRESSION,
)
# Change log for staging's ``processed`` flag. The entry with the highest batch number determines
# whether a row is processed or ``reopened``.
PROCESSED_ROWS = TableSpec(
    "processed_rows",
    dict(id=LONG, batch_no=LONG, reopened=BOOLEAN),
    defaults=dict(reopened="false"),
)
CREATORS = TableSpec(
    "creators",
    dict(creator_id=TEXT, name=TEXT, followers=LONG, extra=TEXT),
    key=("creator_id",),
    lineage=dict(last_staging_id=LONG),
)
VIDEOS = TableSpec(
    "videos",
    dict(
        video_id=TEXT,
        creator_id=TEXT,
        title=TEXT,
        description=TEXT,
        created_at=TIMESTAMP,
        duration_seconds=LONG,
        stats=TEXT,
        raw_json=TEXT,
    ),
    key=("video_id",),
    keep_first=("creator_id", "created_at", "duration_seconds"),
    lineage=dict(last_staging_id=LONG),
    compression=DOCUMENT_COMPRESSION,
)

# Normalized tables for crawled items.

VIDEO_ATTRIBUTES = dict(
    video_id=LONG,
    author_id=LONG,
    text_content=TEXT,
    duration=INT,
    create_time=TIMESTAMP,
    web_video_url=TEXT,
)
IMMUTABLE_VIDEO_COLUMNS = ("author_id", "duration", "create_time")

ENTITY_AUTHORS = TableSpec(
    "entity_authors", dict(author_id=LONG, name=TEXT, avatar=TEXT), key=("author_id",)
)
ENTITY_VIDEOS = TableSpec(
    "entity_videos",
    VIDEO_ATTRIBUTES,
    key=("video_id",),
    keep_first=IMMUTABLE_VIDEO_COLUMNS,
)
VIDEO_INTERACTIONS = TableSpec(
    "video_interactions",
    dict(interaction_id=LONG, video_id=LONG, **COUNTER_COLUMNS),
    key=("video_id",),
    keep_first=("interaction_id",),
)

# The star schema.

DIM_AUTHORS = TableSpec(
    "dim_authors",
    dict(author_id=LONG, author_name=TEXT, avatar_url=TEXT, author_category=TEXT),
    key=("author_id",),
    keep_first=("author_category",),
    lineage=dict(last_seq=LONG),
)
DIM_VIDEOS = TableSpec(
    "dim_videos",
    dict(**VIDEO_ATTRIBUTES, hashtag_list=TEXT),
    key=("video_id",),
    keep_first=IMMUTABLE_VIDEO_COLUMNS,
    sort_by=("author_id", "video_id"),
)
DIM_DATE = TableSpec(
    "dim_date",
    dict(date_key=LONG, day_name=TEXT, calendar_date=DATE),
    key=("date_key",),
)
FACT_VIDEOS = TableSpec(
    "fact_videos",
    dict(
        interaction_id=LONG,
        video_id=LONG,
        author_id=LONG,
        date_key=LONG,
        **COUNTER_COLUMNS,
        created_at=TIMESTAMP,
    ),
    key=("interaction_id",),
    partition_by="date_key",
    sort_by=("author_id", "interaction_id"),
)
# The fact table, enriched with dimension attributes as of each streamed fact's arrival.
ENRICHED_FACTS = replace(
    FACT_VIDEOS, lineage=dict(author_category=TEXT, known_video=BOOLEAN)
)
