"""Small raw tables covering the edge cases that the sources allow.

All data is synthetic, including the names and the deliberately corrupted text. Values are drawn
from small pools, so ties, duplicates and hot keys are common. Source rows use the unknown-member ID,
timestamps fall on hour boundaries and in a daylight-saving gap, and line numbers are not contiguous.
"""

import random
from datetime import datetime, timedelta

from smeltery.sources.raw import TRANSACTION_FIELDS

HEADER = ",".join(TRANSACTION_FIELDS)
MISSING_VALUES = [None, "", " ", "NULL", "\tNULL\r\n", "null"]
VALID_DATES = [
    "2024-11-01",
    "2024-11-02",
    "2024-11-15",
    " 2024-12-5\t",
    "2024-12-01",
    "2024-12-31",
    "2025-1-1",
    "0001-01-01",
]
INVALID_DATES = [
    "2024-02-30",
    "2024",
    "2024-11",
    "2024/11/01",
    "2024-11-01T10:00",
    "0000-01-01",
    "２０２４-11-01",
]
VALID_AMOUNTS = [
    "1.005",
    "407.155",
    "684.05",
    "1e3",
    "+1100.5",
    ".5",
    "5.",
    " 990 ",
    "0.0000000005",
    "25E-2",
    "98765.4321",
]
INVALID_AMOUNTS = [
    "0",
    "-0.00",
    "-3",
    "0.0000000004",
    "1,5",
    "12.5d",
    "NaN",
    "inf",
    "-INF",
    "9" * 30,
    "٣",
    "0x1p3",
]
CATEGORIES = [
    "Home",
    "Electronics",
    " Electronics\n",
    "Beauty",
    "Automotive",
    "home",
    "雑貨",
    "😀",
    "ｚ",
    'a,"b"',
]
FLAGS = ["TRUE", " true ", "FALSE", "False", "t", "1"]
TEXTS = [
    "Zoë  ÅNGSTRÖM",
    " Completed\t",
    "completed",
    "COMPLETED",
    "started",
    "n/a",
    "\u00a0x",
    *MISSING_VALUES,
]
COUNTS = [
    "12",
    " -7 ",
    "+3",
    "0",
    "999999999",
    "1000000000",
    "12.0",
    "1,200",
    "many",
    *MISSING_VALUES,
]
SCORES = [
    "10",
    "20",
    "7.125",
    " -2.005",
    "0",
    "9999999.994",
    "9999999.995",
    "5.",
    ".5",
    "85%",
    "1e1",
    None,
]
VALID_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00",
    " 2024-03-10 09:00:00",
    "2024-01-01 00:00:00",
    "2024-12-24 18:00:00",
]
INVALID_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10",
    "0000-00-00 00:00:00",
    None,
]
BASE_DATETIMES = [
    datetime(2024, 3, 10, 2),
    datetime(2024, 9, 30, 23),
    datetime(2024, 10, 1),
    datetime(2024, 12, 1),
]
LAGS = [
    timedelta(seconds=seconds)
    for seconds in (-1.5, 0, 0.000001, 59.25, 3600, 3600.000001, 50 * 3600)
]
STUDENTS = [-99, *range(1, 20), 70_000]
CLASSES = [-99, *range(1, 9)]
PROGRAMMES = [-99, 1, 2, 3]
CONTENT = [-99, *range(1, 8)]
ASSESSMENTS = [-99, *range(1, 10)]


class _EdgeCaseGenerator(random.Random):
    def mostly(self, common_values: list, rare_values: list) -> object:
        return self.choice(common_values if self.random() < 0.8 else rare_values)

    def link(self, ids: list[int]) -> int | None:
        """Return a skewed foreign key, sometimes null or orphaned. One hot key gets about a third of all rows."""
        return self.mostly(ids + [ids[1]] * (len(ids) // 2), [None, 404, ids[-1]])

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def texts(self, *columns: str) -> dict:
        return {column: self.choice(TEXTS) for column in columns}

    def transaction(self) -> dict:
        return {
            "transaction_id": self.mostly(
                [f"T{number}" for number in range(150)],
                ["T1", "t1", " T1", *MISSING_VALUES],
            ),
            "customer_id": self.mostly(
                [f"C{number}" for number in range(40)] + ["guest"] * 25, MISSING_VALUES
            ),
            "signup_date": self.mostly(VALID_DATES, INVALID_DATES + MISSING_VALUES),
            "purchase_date": self.mostly(VALID_DATES, INVALID_DATES + MISSING_VALUES),
            "amount": self.mostly(
                VALID_AMOUNTS + [f"{self.uniform(1, 1500):.2f}"] * 11,
                INVALID_AMOUNTS + MISSING_VALUES,
            ),
            "item_category": self.mostly(CATEGORIES, MISSING_VALUES),
            "is_returned": self.mostly(FLAGS, MISSING_VALUES),
        }

    def loads(self) -> list[dict]:
        rows = [
            self.transaction() | {"loaded_at": datetime(2025, 1, self.randint(1, 5))}
            for _ in range(200)
        ]
        valid_row = dict(
            zip(
                TRANSACTION_FIELDS,
                ["T7", "C7", "2024-01-01", "2024-12-02", "5", None, "TRUE"],
                strict=True,
            )
        )
        rows.append(valid_row | {"loaded_at": datetime(2025, 1, 6)})
        rows.append(valid_row | {"amount": "0", "loaded_at": datetime(2025, 1, 7)})
        return [
            row | {"row_id": row_id}
            for row, row_id in zip(
                rows, self.sample(range(1000), len(rows)), strict=True
            )
        ]

    def csv_line(self) -> str:
        def format_field(value: str | None) -> str:
            text = (value or "").replace("\n", "")
            should_quote = value is not None and (
                self.random() < 0.3 or "," in text or '"' in text
            )
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        line = ",".join(map(format_field, self.transaction().values()))
        edge_case_lines = [
            "",
            "  ",
            ",,,,,,",
            HEADER,
            line + ",",
            line[:9],
            '"' + line,
            "#" + line,
            line + "\r",
        ]
        return self.mostly([line], edge_case_lines)

    def csv_files(self) -> list[dict]:
        body = [self.csv_line() for _ in range(80)]
        files = {
            "plain.csv": [HEADER, *body],
            "again 100%+é.csv": [HEADER, *body],
            "_reordered.csv": [HEADER, *reversed(body)],
            "marked.csv.gz": ["\ufeff" + HEADER, *body[:9]],
            "shop=7/header:only": [HEADER],
            "headless.csv": body[9:30],
            "blank_first.csv": ["", *body[30:40]],
        }
        return [
            {
                "file_name": name,
                "line_no": line_no,
                "arrived_at": self.choice(BASE_DATETIMES[index % 3 :]),
                "line": line,
            }
            for index, (name, lines) in enumerate(files.items())
            for line_no, line in zip(
                sorted(self.sample(range(2, 250_000), len(lines))), lines, strict=True
            )
        ]

    def feed(
        self, key_col: str, ids: list[int], num_changes: int, make_payload
    ) -> list[dict]:
        rows = []
        for change_seq in self.sample(range(10_000), num_changes):
            committed_at = self.choice(BASE_DATETIMES) + self.choice(LAGS)
            op = self.choice("IUUUdD")
            loaded_at = committed_at + self.choice(LAGS)
            metadata = {
                "change_seq": change_seq,
                "op": op,
                "committed_at": committed_at,
                "loaded_at": loaded_at,
            }
            rows.append(
                metadata
                | {key_col: self.mostly(ids, ids[2:3])}
                | ({} if op == "D" else make_payload())
            )
        return self.with_copies(rows)

    def student(self) -> dict:
        typed_fields = {
            "birth_year": self.choice(COUNTS),
            "registered_at": self.mostly(VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
        }
        return (
            self.texts("full_name", "email", "gender", "home_region", "status")
            | typed_fields
        )

    def submission(self) -> dict:
        return self.texts("status", "feedback") | {
            "student_id": self.link(STUDENTS),
            "assessment_id": self.link(ASSESSMENTS),
            "attempt_no": self.choice(COUNTS),
            "score": self.mostly(SCORES[:3], SCORES),
            "duration_seconds": self.choice(COUNTS),
            "submitted_at": self.mostly(VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
        }

    def activity(self, activity_id: int) -> dict:
        occurred_at = self.choice(BASE_DATETIMES) + self.choice(LAGS)
        return self.texts("activity_type", "status") | {
            "activity_id": activity_id,
            "student_id": self.link(STUDENTS),
            "content_id": self.link(CONTENT[:-2]),
            "duration_seconds": self.choice(COUNTS),
            "occurred_at": occurred_at,
            "loaded_at": occurred_at + self.choice(LAGS),
        }

    def enrolment(self, enrolment_id: int) -> dict:
        return self.texts("status") | {
            "enrolment_id": enrolment_id,
            "student_id": self.link(STUDENTS),
            "class_id": self.link(CLASSES),
            "enrolled_at": self.mostly(VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
        }

    def versions(self, key_col: str, ids: list[int]) -> list[dict]:
        """Generate rows with the columns of all four versioned tables; each table selects the ones in its schema."""
        return self.with_copies(
            [
                self.texts("class_name", "delivery_mode", "programme_name", "faculty")
                | self.texts("title", "content_type", "summary")
                | {
                    column: self.choice(COUNTS)
                    for column in ("capacity", "duration_weeks", "expected_minutes")
                }
                | {
                    "programme_id": self.link(PROGRAMMES),
                    "content_id": self.link(CONTENT),
                }
                | {
                    "max_score": self.mostly(SCORES[:2], SCORES),
                    key_col: row_id,
                    "updated_at": updated_at,
                }
                for row_id in ids
                for updated_at in self.sample(BASE_DATETIMES, self.randint(1, 3))
            ]
        )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    student_changes = generator.feed("student_id", STUDENTS, 90, generator.student)
    sorted_changes = sorted(student_changes, key=lambda change: change["change_seq"])
    snapshot = {
        change["student_id"]: change
        for change in sorted_changes
        if change["committed_at"] <= BASE_DATETIMES[2]
    }
    return {
        "raw_transactions": generator.with_copies(
            [generator.transaction() for _ in range(500)]
        ),
        "transaction_loads": generator.loads(),
        "transaction_csv_lines": generator.csv_files(),
        "student_changes": student_changes,
        "student_extract": [
            row | {"extracted_at": generator.choice(BASE_DATETIMES[1:3])}
            for row in list(snapshot.values())[2:]
        ],
        "submission_changes": generator.feed(
            "submission_id", [*range(200), 70_000, -99], 500, generator.submission
        ),
        "activity_log": generator.with_copies(
            [generator.activity(activity_id) for activity_id in range(-100, 100)]
        ),
        "enrolments": generator.with_copies(
            [generator.enrolment(enrolment_id) for enrolment_id in range(150)]
        ),
        "classes": generator.versions("class_id", CLASSES),
        "programmes": generator.versions("programme_id", PROGRAMMES),
        "course_content": generator.versions("content_id", CONTENT),
        "assessments": generator.versions("assessment_id", ASSESSMENTS),
    }
