"""Generate small random input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted lines and pages. IDs are drawn from
small ranges and timestamps from a coarse grid, so that ties, duplicates and exact boundary values
are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

START = datetime(2024, 9, 21, tzinfo=timezone.utc)
TAGS = [
    "jazz",
    "Jazz",
    "food",
    "art",
    "run",
    "null",
    "007",
    "café",
    "ÉTÉ",
    "йога",
    "set_1",
    "😀",
]
PHRASES = ["folk-dance", "Folk.Dance", "la-la", "la/la/la", "art+run", "jazz!", "-"]
WORDS = [
    *TAGS,
    *"folk dance la la la The the a And in 2016 2nd don't x y z q w e r ｚ".split(),
]
CITIES = [
    "Oslo",
    "oslo",
    " Oslo ",
    "LIMA",
    "Lima",
    "Unknown",
    "",
    " ",
    "Åre",
    "lima c\nd",
    None,
]
NAMES = [
    "Sam",
    "Sam",
    "sam",
    " Sam",
    "",
    "null",
    None,
    "😀" * 21,
    "ｚ",
    "Exactly twenty chars",
]
SEPARATORS = ["\t"] * 40 + [" ", "  ", "\t\t", " \t", "\x0b", "\f"]
BAD_IDS = [
    "",
    "x",
    "1.0",
    "1e1",
    "٣",
    "+",
    "1\u00a0",
    "1\x01",
    "2147483648",
    "9" * 20,
    "-1",
    "77",
]
BAD_TIMESTAMPS = [
    "2024",
    "20240925",
    "20240231000000",
    "20240925240000",
    "yyyyMMdd",
    "😀" * 7,
    "é" * 9,
]
BAD_BODIES = [
    None,
    "",
    "<html>502</html>",
    '{"error":{}}',
    '{"data":null}',
    '{"data":{}}',
    "[]",
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    return _TableGenerator(seed).tables()


class _TableGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        return {
            "log_lines": self.log_lines(),
            "tag_lines": self.dictionary(25, self.tag_list),
            "city_lines": self.dictionary(
                7, lambda: self.choice(["oslo", "lima", "Lima", "åre"])
            ),
            "event_catalog": self.catalog(),
            "attendance": self.repeat_some(
                [(self.event_id(), *self.person()) for _ in range(700)]
            ),
            "search_pages": self.pages(self.searched_tag, self.event_record),
            "attendee_pages": self.pages(self.event_id, self.attendee_record),
        }

    def rarely(self, edge_cases, default, probability: float = 0.05):
        return self.choice(edge_cases) if self.random() < probability else default

    def skewed(self, size: int) -> int:
        """Return 1 a third of the time, otherwise a random integer below ``size``."""
        return 1 if self.random() < 1 / 3 else self.randrange(size)

    def repeat_some(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 8)

    def time(self) -> datetime:
        hours = self.choice([0, 0, 0.5, 1, 1.5, 6, 23.5])
        seconds = self.rarely([-1, 1], 0, 0.3)
        return START + timedelta(days=self.randrange(17), hours=hours, seconds=seconds)

    def fine_time(self) -> datetime:
        return self.time() + timedelta(microseconds=self.rarely([-1, 1], 0, 0.3))

    def written_id(self, numeric_id: int) -> str:
        return self.rarely(BAD_IDS, self.rarely(["+", "00"], "") + str(numeric_id))

    def join(self, fields: list[str]) -> str:
        line = (
            "".join(field + self.choice(SEPARATORS) for field in fields[:-1])
            + fields[-1]
        )
        line = self.rarely(SEPARATORS, "") + line + self.rarely(SEPARATORS[-8:], "")
        return self.rarely([line[: self.randrange(len(line) + 1)], "", " "], line)

    def tag_list(self) -> str:
        tags = self.choices(TAGS + PHRASES + ["", "jazz"], k=self.randint(1, 6))
        return self.rarely([","], ",".join(tags) + self.rarely([",", ",,"], ""), 0.1)

    def dictionary(self, size: int, make_value) -> list[tuple]:
        header = "3\tHEADER"
        ids = [*range(size), *self.choices(range(size), k=size)]
        lines = [
            self.rarely([header], self.join([self.written_id(n), make_value(), "ON"]))
            for n in ids
        ]
        return [
            (3 * n - 5, line)
            for n, line in enumerate([header, *lines, f"1 {make_value()}"])
        ][::-1]

    def log_lines(self) -> list[tuple]:
        lines = []
        for _ in range(1500):
            logged_at = self.time()
            raw_timestamp = self.rarely(
                BAD_TIMESTAMPS, logged_at.strftime("%Y%m%d%H%M%S")
            )
            free_text = self.choices(["a", "b\u00a0c", "d "], k=self.randrange(3))
            city_id = self.written_id(self.skewed(9))
            tag_list_id = self.written_id(self.skewed(26))
            lines.append(
                (
                    logged_at,
                    self.join(
                        [
                            "id",
                            raw_timestamp,
                            *free_text,
                            city_id,
                            *"1" * 12,
                            tag_list_id,
                            "0",
                        ]
                    ),
                )
            )
        delays = [
            timedelta(seconds=n) for n in (-0.5, 1, 1, 7200, 7200.000001, 500_000)
        ]
        return [
            (2 * n, self.choice("abc"), logged_at + self.choice(delays), line)
            for n, (logged_at, line) in enumerate(self.repeat_some(lines))
        ]

    def text(self, word_limit: int) -> str | None:
        words = self.choices(WORDS, k=self.randrange(word_limit))
        text = "".join(
            word + self.choice([" ", " ", ", ", "-", "\n"]) for word in words
        )
        return self.rarely([None], text, 0.2)

    def searched_tag(self) -> str:
        return self.choice(TAGS[2:] + ["x", ""])

    def event_id(self) -> str:
        return str(self.skewed(80))

    def event(self, event_id) -> tuple:
        default_place = {"location": {"city": self.choice(CITIES)}}
        place = self.rarely([None, {"location": None}], default_place, 0.1)
        attending_count = self.rarely([None, 2_000_000_000, -3], self.randrange(9), 0.3)
        start_time = self.rarely([None], self.fine_time(), 0.25)
        return (
            str(event_id),
            self.text(4),
            self.text(30),
            attending_count,
            place,
            start_time,
        )

    def catalog(self) -> list[tuple]:
        events = [self.event(n) for n in range(70)]
        reposts = [
            (str(100 + n), *event[1:])
            for n, event in enumerate(self.choices(events, k=6))
        ]
        return self.repeat_some(events + reposts)

    def person(self) -> tuple:
        return self.rarely([None, ""], str(self.skewed(60))), self.choice(NAMES)

    def attendee_record(self) -> dict:
        return dict(zip(["id", "name"], self.person()))

    def event_record(self) -> dict:
        event_id = self.event_id()
        # Limit each event to a few versions so that consecutive observations are often identical.
        *values, start_time = _TableGenerator(f"{event_id} {self.skewed(3)}").event(
            event_id
        )
        tz = timezone(timedelta(minutes=self.choice([0, -420, 330])))
        formatted_time = start_time and start_time.astimezone(tz).strftime(
            "%Y-%m-%dT%H:%M:%S%z"
        )
        edge_case_times = [
            "2024-10-01",
            "2024-02-30",
            "soon",
            "2024-10-01T10:00:00Z",
            "2024-10-1",
        ]
        values[0] = self.rarely([None], event_id)
        field_names = [
            "id",
            "name",
            "description",
            "attending_count",
            "place",
            "start_time",
        ]
        return dict(
            zip(
                field_names,
                [*values, self.rarely(edge_case_times, formatted_time, 0.15)],
            )
        )

    def body(self, make_record, is_last: bool) -> str | None:
        records = [
            self.rarely([None, {}], make_record(), 0.1)
            for _ in range(self.randrange(6))
        ]
        page = {
            "data": records + records[:1],
            "paging": {"next": self.choice(["c1", ""])},
        }
        if is_last:
            page["paging"] = self.choice([None, {}, {"next": None}])
        body = json.dumps(page, ensure_ascii=self.random() < 0.5)
        malformed_bodies = [
            body[: self.randrange(len(body))],
            body + "]",
            body + body,
            f"[{body}]",
        ]
        return self.rarely(BAD_BODIES + malformed_bodies, body, 0.12)

    def pages(self, make_key, make_record) -> list[tuple]:
        rows = []
        for _ in range(90):
            fetch_key = (self.randrange(40), make_key())
            n_pages = self.randint(1, 3)
            fetched_at = self.fine_time()
            for page_no in [
                *range(n_pages),
                *self.rarely([[0], [-1], [n_pages], [5]], [], 0.4),
            ]:
                landed_at = self.rarely([self.fine_time()], fetched_at, 0.2)
                rows.append(
                    (
                        *fetch_key,
                        page_no,
                        landed_at,
                        self.body(make_record, page_no == n_pages - 1),
                    )
                )
        rows = self.repeat_some(rows)
        self.shuffle(rows)
        return [(page_id, *row) for page_id, row in enumerate(rows)]
