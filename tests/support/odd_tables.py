"""Generate small input tables that cover edge cases within their key constraints.

All data is synthetic, and some of the JSON is deliberately malformed. Values are sampled from
short lists, so ties, duplicates and collisions are common, and every nullable column is
occasionally null.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from clipmill.schemas import COUNTERS
from tests.support.inputs import START_TIME

VIDEO_IDS = [7_000_000_000_000_000_001 + n for n in range(30)] + [0, 2**63 - 1]
AUTHOR_IDS = [6_000_000_000_000_000_001 + n for n in range(12)] + [7]
BAD_IDS = ["", " 7", "7\n", "007", "+7", "-7", "x1", "٧", "7.0", str(2**63), "😂", "ｚ"]
TEXTS = [
    "",
    " ",
    "null",
    'a "b"\\',
    "x\r\ny ",
    "Việt 😂",
    "مرحبا",
    "#Fyp#a_1 #việt😂 # #ミケ",
]
TAGS = [
    "fyp",
    "FYP",
    "fyp ",
    "",
    "a,b",
    "việt",
    "VIỆT",
    "viet",
    "ミケ",
    "😂",
    "ｚ",
    "a_1",
    "dance",
]
DEVICES = [
    "edge",
    "a_run_b",
    "Máy 1",
    "_hidden",
    ".dot",
    "c:1",
    "50%+x",
    "%41",
    "[*]?",
    "d" * 300,
]
FOLDERS = ["/data", "/data/", "/data/a=b", "/data/../x", "relative", "/dữ liệu/_x", ""]
SOURCES = [
    "café",
    "CAFE",
    "cafe ",
    "ca fe",
    "ca fe",
    "clips",
    "Clîps",
    "new",
    "NÉW",
    "",
]
STEPS = ["Init", "Connect Database", "Crawl", "Save File", ""]
FORMATS = ["%Y-%m-%d", "%Hh%M 'ngày' %d", "%%Y", "%", "%Q", "", "yyyy", "%S%S\n"]
NUMBERS = [
    0,
    12,
    -1,
    12.7,
    "12.7K",
    "many",
    "",
    " 5",
    "007",
    2**63 - 1,
    2**63,
    True,
    None,
]
TIMES = [
    "2025-03-09T02:30:00",
    "2025-3-9T2:3:4",
    "2025-03-09T02:30:00.500Z",
    "2025-03-09T02:30:00+07:00",
    "2025-02-30T00:00:00",
    "2025-03-09T24:00:00",
    "2025-03-09T02:30:60",
    "2025-03-09 02:30:00",
    1741487400,
    None,
]
NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "null",
    '"gone"',
    "12",
    "[]",
    '[{"id": "1"}]',
    "{'id': '1'}",
    '{"id": "1',
]


class EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def build(self) -> dict[str, list[dict]]:
        files = {
            file["file_path"]: file for file in (self.landing_file() for _ in range(60))
        }
        self.paths = list(files)[:15]
        items = [self.item(seq) for seq in self.serials(400)]
        dates = [START_TIME.date() + timedelta(offset) for offset in (-3, 0, 1, 7, 15)]
        tables = {
            "crawl_runs": [self.run(attempt_id) for attempt_id in self.serials(80)],
            "crawl_items": items + self.random.choices(items, k=30) + items[:1] * 20,
            "landing_files": [*files.values(), *list(files.values())[10:20]],
            "staging_raw": [self.staged_row(row_id) for row_id in self.serials(200)],
            "creators": [self.creator(author_id) for author_id in AUTHOR_IDS[::2]],
            "videos": [self.video(video_id) for video_id in VIDEO_IDS[::2]],
            "config_log": [self.source(config_id) for config_id in self.serials(10)],
            "control_log": [self.log_row(log_id) for log_id in self.serials(150)],
            "dim_authors": [
                self.dim_author(author_id) for author_id in AUTHOR_IDS[:9] + [5, 10, 11]
            ],
            "dim_videos": [
                self.dim_video(video_id) for video_id in VIDEO_IDS[:22] + [5]
            ],
            "dim_date": [self.dim_day(day) for day in dates],
            "fact_videos": [self.fact(row_id - 900) for row_id in self.serials(500)],
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def pick(self, values: Sequence):
        """Sample a value, skewed toward the first one to simulate a hot key."""
        return values[0] if self.random.random() < 0.3 else self.random.choice(values)

    def maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def holes(self, **row) -> dict:
        return {name: self.maybe(value) for name, value in row.items()}

    def some(self, factory, max_length: int) -> list:
        return [
            self.maybe(factory()) for _ in range(self.random.randint(0, max_length))
        ]

    def serials(self, count: int) -> list[int]:
        return sorted(self.random.sample(range(-5, 2 * count), count))

    def time(self) -> datetime:
        return START_TIME + timedelta(
            days=self.pick([0, 1, 2, 3, 6, 7, 8, 15, 29]),
            minutes=self.pick([0, 30, 60, 91, 900]),
            microseconds=self.pick([0, 0, 0, 1, 750_000]),
        )

    def epoch(self) -> int:
        return int((self.time() - datetime(1970, 1, 1)).total_seconds()) * self.pick(
            [1] * 9 + [-1]
        )

    def id_text(self, ids: Sequence[int]) -> str:
        return (
            self.random.choice(BAD_IDS)
            if self.random.random() < 0.15
            else str(self.pick(ids))
        )

    def counter(self) -> int:
        return self.pick(
            [self.random.randint(1, 5000), 100, 100, 0, -1, 2**31, -(2**31) - 1]
        )

    def counters(self) -> dict:
        return {name: self.counter() for name in COUNTERS}

    def avatar(self) -> str:
        return self.pick(["a.jpg?1", "a.jpg?2", "a.jpg", "b.jpg?1?2", "?", ""])

    def file_name(self) -> str:
        timestamp = self.pick(
            [f"{self.time():%d%m%YT%H%M%S}"] * 8 + ["30022025T000000", "1"]
        )
        suffix = self.pick([".json"] * 12 + [".JSON", ".json.tmp", " (1).json"])
        return f"{self.pick([*DEVICES, ''])}_run_{timestamp}Z{suffix}"

    def settings(self) -> dict:
        return self.holes(
            api_endpoint=self.pick(TEXTS),
            file_pattern=self.pick(
                ["*.json", "*", "edge_*", "[*]?_*", "M?y *", "50%+*", "", "."]
            ),
            date_format=self.pick(FORMATS),
            schedule_time=self.pick(["0 8 * * *", "0 8 * * * ", "daily"]),
        )

    def run(self, attempt_id: int) -> dict:
        finished_at = self.time()
        return dict(
            attempt_id=attempt_id,
            device_id=self.pick(DEVICES),
            started_at=finished_at - timedelta(days=self.pick([30, 0, -1])),
            finished_at=finished_at,
            source_name=self.pick(SOURCES),
            source_url=self.pick(
                ["https://a.example", "HTTPS://A.EXAMPLE", "https://b.example"]
            ),
            file_path=self.pick(FOLDERS),
            failed_step=self.pick(STEPS) if self.random.random() < 0.5 else None,
            **self.holes(
                run_id=self.pick(
                    ["r", "007", "", "a/b=c", " ", "%41", "chạy", "null", "1e3"]
                ),
                dataset_id=self.pick(["d", "D", "", "2025-01-01", "_x", "a:b\n"]),
                search_tags=self.some(lambda: self.pick(TAGS[:6]), 3),
                results_per_page=self.pick([1, 3, 0]),
                error_text=self.pick([*TEXTS, "e" * 40_000]),
            ),
            **self.settings(),
        )

    def item(self, seq: int) -> dict:
        author_metrics = {
            name: self.counter() for name in ("following", "fans", "heart", "video")
        }
        location_codes = {
            key: self.pick(["1", "2", "", "unknown"])
            for key in ("city_code", "location_id")
        }
        payload = self.holes(
            id=self.id_text(VIDEO_IDS),
            text_content=self.pick(
                [*TEXTS, *TEXTS, "#A #a #b", "é" * 33_000 + " #end"]
            ),
            text_language=self.pick(["en", "EN", ""]),
            create_time=self.epoch(),
            is_ad=self.pick([False, True]),
            is_sponsored=self.pick([False, False, True]),
            web_video_url=self.pick(TEXTS),
            author_meta=self.holes(
                id=self.id_text(AUTHOR_IDS),
                name=self.pick(["ann", "Ann", "", "😂" * 255, "n" * 256]),
                verified=self.pick([False, False, True]),
                avatar=self.avatar(),
                **author_metrics,
            ),
            music_meta=self.holes(
                music_id=self.pick(["1", "2", ""]), music_name=self.pick(TEXTS)
            ),
            location_meta=self.holes(
                country_code=self.pick(["VN", ""]), **location_codes
            ),
            video_meta=self.holes(
                duration=self.pick([15, 16, 60, 61, 0, -1]),
                subtitle_links=self.some(
                    lambda: self.holes(language=self.pick(["en", ""])), 3
                ),
            ),
            detailed_mentions=self.some(
                lambda: self.holes(id=self.id_text(AUTHOR_IDS)), 2
            )
            * self.pick([0, 0, 0, 1]),
            hashtags=self.some(lambda: self.holes(name=self.pick(TAGS)), 12),
            effect_stickers=self.some(
                lambda: self.holes(sticker_id=self.pick(["1", "en", ""])), 2
            ),
            search_hashtag=self.holes(views=10**14, name=self.pick(TAGS[:6])),
            **self.counters(),
        )
        attempt_id = self.pick(range(20, 100))
        pos = self.random.randint(0, 3)
        return dict(
            seq=seq, attempt_id=attempt_id, pos=pos, fetched_at=self.time(), **payload
        )

    def json_object(self, **fields) -> dict:
        """Build a JSON object with some fields randomly set to null or omitted."""
        return {
            k: v for k, v in self.holes(**fields).items() if self.random.random() > 0.1
        }

    def json_id(self, ids: Sequence[int]) -> str | int:
        return self.pick([self.id_text(ids), self.pick(ids)])

    def flat_document(self) -> dict:
        creator = self.json_object(
            id=self.json_id(AUTHOR_IDS),
            name=self.pick([*TEXTS, 5]),
            followers=self.pick(NUMBERS),
        )
        return self.json_object(
            id=self.json_id(VIDEO_IDS),
            creator=self.pick([creator] * 9 + ["gone", [creator]]),
            title=self.pick([*TEXTS, False]),
            description=self.pick(TEXTS),
            create_time=self.pick(TIMES),
            duration=self.pick(NUMBERS),
            stats=self.pick(
                [{"plays": self.counter(), "x": [None, "😂"]}, {}, [], "null", 0]
            ),
        )

    def crawl_document(self) -> dict:
        return self.json_object(
            id=self.json_id(VIDEO_IDS),
            text=self.pick([*TEXTS, 5, {"a": 1}]),
            createTime=self.pick([self.epoch(), "12", 1.5]),
            createTimeISO=self.pick(TIMES),
            authorMeta=self.json_object(
                id=self.json_id(AUTHOR_IDS),
                name=self.pick(TEXTS),
                fans=self.pick(NUMBERS),
            ),
            videoMeta=self.json_object(duration=self.pick([*NUMBERS, 2**31])),
            locationMeta=self.pick([{"city": "Huế"}, {"city": ""}, "none"]),
            playCount=self.pick([self.counter(), self.counter(), "12", 12.0, True]),
            hashtags=self.pick(
                [[{"name": "fyp"}, None, "bare", [[1, {"deep": []}]]], [], {}, "x"]
            ),
        )

    def dumps(self, value) -> str:
        text = json.dumps(
            value, ensure_ascii=self.pick([False, True]), indent=self.pick([None, 1])
        )
        return self.pick(
            [text] * 12 + [f" {text}\n", text[:-1], text + "]", f"{text},{text}"]
        )

    def landing_file(self) -> dict:
        elements = self.some(
            lambda: self.pick([self.crawl_document()] * 6 + [{}, "{}", 1, []]), 6
        )
        return dict(
            file_path=f"{self.pick(FOLDERS)}/{self.file_name()}",
            modified_at=self.time(),
            file_text=self.pick(
                [self.dumps(elements + elements[:1])] * 20 + NON_OBJECT_PAYLOADS
            ),
        )

    def staged_row(self, row_id: int) -> dict:
        flat_doc = self.flat_document()
        crawl_doc = self.crawl_document()
        document = self.dumps(
            self.pick([flat_doc, crawl_doc, {**crawl_doc, **flat_doc}])
        )
        return dict(
            id=row_id,
            device_id=self.pick(DEVICES[::9]),
            fetched_at=self.pick([START_TIME, self.time()]),
            raw_json=self.pick([document] * 20 + NON_OBJECT_PAYLOADS),
            **self.holes(
                run_id=self.pick(["r", "r" * 255, "r" * 256]),
                file_path=self.pick(self.paths),
                processed=self.pick([False, False, True]),
            ),
        )

    def creator(self, author_id: int) -> dict:
        values = self.holes(
            name=self.pick(TEXTS), followers=self.pick([0, 12]), extra='{"a": 1}'
        )
        return dict(creator_id=str(author_id), **values)

    def video(self, video_id: int) -> dict:
        values = self.holes(
            creator_id=self.id_text(AUTHOR_IDS),
            title="stored",
            created_at=self.time(),
            duration_seconds=self.counter(),
            stats="{}",
            raw_json="{}",
        )
        return dict(video_id=str(video_id), **values)

    def source(self, config_id: int) -> dict:
        values = self.holes(
            source_name=self.pick(SOURCES[:6]),
            source_url="https://a.example",
            file_path=self.pick([*FOLDERS, "/dat"]),
            is_active=self.pick([True, True, False]),
        )
        return dict(id_config=config_id, **values, **self.settings())

    def log_row(self, log_id: int) -> dict:
        file_names = [path.rpartition("/")[2] for path in self.paths[:10]]
        values = self.holes(
            id_config=self.pick(range(8)),
            file_name=self.pick([*STEPS, *file_names, self.file_name()]),
            status=self.pick(["FAILED", "SUCCESS", "SUCCESS", "success"]),
            extract_time=self.time(),
            total_record=self.random.randint(0, 12),
            error_message=self.pick([*TEXTS, "ỗ" * 40_000 + " "]),
            created_at=self.time(),
            update_at=self.time(),
        )
        return dict(id=log_id, **values)

    def dim_author(self, author_id: int) -> dict:
        values = self.holes(
            author_name=self.pick(["ann", "Ann"]),
            avatar_url=self.avatar(),
            author_category=self.pick(["food", "Food", "", None]),
        )
        return dict(author_id=author_id, **values)

    def dim_video(self, video_id: int) -> dict:
        values = self.holes(
            author_id=self.pick(AUTHOR_IDS),
            text_content=self.pick(TEXTS),
            duration=self.pick([15, 16, 60, 61, 0, -1]),
            create_time=self.pick([START_TIME - timedelta(days=1), self.time()]),
            web_video_url="stored",
            hashtag_list=",".join(self.random.sample(TAGS, self.random.randint(0, 3))),
        )
        return dict(video_id=video_id, **values)

    def dim_day(self, day: date) -> dict:
        values = self.holes(
            day_name=self.pick([f"{day:%A}", "sunday"]), calendar_date=day
        )
        return dict(date_key=int(f"{day:%Y%m%d}"), **values)

    def fact(self, interaction_id: int) -> dict:
        created_at = self.time() - timedelta(days=self.pick([0, 0, 5]))
        values = self.holes(
            video_id=self.pick(VIDEO_IDS),
            author_id=self.pick(AUTHOR_IDS),
            date_key=self.pick([int(f"{created_at:%Y%m%d}")] * 20 + [-1]),
            created_at=created_at,
            **self.counters(),
        )
        return dict(interaction_id=interaction_id, **values)
