"""A small, skewed dataset with many edge-case values, in which one app accounts for a third of all rows.

All data is synthetic, and the invalid values and malformed lines are intentional.
"""

import math
from datetime import timedelta
from random import Random

from shelflens.sources.schemas import LISTING_DETAILS
from tests.builders import archived_lines, at, crawl, feed_review

HOT_APP = "Giant"
NAMES = [
    *(
        "Alpha",
        "alpha",
        " Alpha",
        "Alpha ",
        "Alphá",
        "Alphá",
        "Alpa",
        "Allpha",
        "Alpho",
    ),
    *(
        "007",
        "7",
        "a,b",
        'say "hi"',
        "§ign",
        "back\\slash",
        "😀 Fun",
        "ｚ Fun",
        "#tag",
        "nan",
        "NaN",
        "",
        " ",
    ),
    "Long " * 60,
    *(f"App {index}" for index in range(25)),
]

# Maps each field to (typical values, edge-case values).
LISTING_VALUES = {
    "category": (
        ["TOOLS", "PLAY", "PLAY;KIDS", "OFFICE"],
        ["play", "", ";PLAY", "TOOLS;", "ÄRZTE"],
    ),
    "rating": (
        ["1.0", "2.0", "2.9", "3.0", "3.9", "4.0", "4.1", "4.5", "4.8", "5.0"],
        [
            "NaN",
            "nan",
            "n/a",
            "4,3",
            " 4.1",
            "4.1 ",
            "7.5",
            "-1",
            "4.",
            "+4.2",
            ".5",
            "45e-1",
            "4.5f",
            "Infinity",
            "",
        ],
    ),
    "reviews": (
        ["0", "3", "12", "012", "150", "2400", "999999999999"],
        [
            "12.7",
            "2.0M",
            "1,340",
            "-1",
            "-1.9",
            ".5",
            "1e3",
            " 7",
            "1000000000000",
            "99999999999999999999",
            "٣",
        ],
    ),
    "app_size": (
        ["19M", "640k", "1.4G", "Varies with device"],
        ["8.2K", "7MM", "1,010K", "12 MB", "M", "NaNM", "1.M"],
    ),
    "installs": (
        ["0", "10+", "1,000+", "50,000+", "1,000,000+", "500,000,000+"],
        ["500", "1.000+", "Free", "+", ""],
    ),
    "app_type": (["Free", "Free", "Paid"], ["NaN", "free", "0"]),
    "price": (
        ["0", "0", "0", "$0.99", "$1.05", "$1.15", "$1.25", "$1.49", "$2.50"],
        [
            "$399.99",
            "$80",
            "US$3.5",
            "$1,099.00",
            "2.99$",
            "€1.99",
            "$",
            "$0",
            "$0.004",
            "$-2",
            "$NaN",
            "$ 1e1",
            "0.0",
        ],
    ),
    "content_rating": (["Everyone", "Teen"], ["Ages 10+", " "]),
    "genres": (
        ["Tools", "Riddles", "Riddles;Cards", "Art & Design;Tools;Cards"],
        [
            "Tools;",
            "Cards;Cards",
            "Cards; Tools",
            ";",
            "",
            "tools",
            "a/b=c%20",
            "Rätsel;😀;ｚ",
            "1",
            "01",
        ],
    ),
    "last_updated": (
        ["January 7, 2022", "March 07, 2023", "February 29, 2024", "March 10, 2024"],
        [
            "2023-01-02",
            "Sept 3, 2023",
            "march 7, 2023",
            "February 29, 2023",
            "May 0, 2023",
            "May 5,2023",
            "May 5, 23",
        ],
    ),
    "current_ver": (
        ["1.0", "1.0", "1.1", "2.0"],
        ["Varies with device", "NaN", "beta, maybe"],
    ),
    "android_ver": (
        [
            "4.0.3 and up",
            "4.1 and up",
            "4.10 and up",
            "10 and up",
            "Varies with device",
        ],
        [
            "NaN",
            "4.1 - 7.1.1",
            "4.4W and up",
            "5.",
            "04.01",
            "12345.1",
            "4.12345",
            " 4.1",
        ],
    ),
}

WORDS = [
    "good",
    "Good",
    "bad",
    "crashes",
    "don't",
    "très",
    "ПЛОХО",
    "ads",
    "slow2start",
    "😀",
    "§",
    "a\\b",
    '"so"',
]
EDGE_CASE_TEXTS = [
    "nan",
    "",
    " ",
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nends\n",
    "tab\t",
    "ends in \\",
    '""',
    "﻿x",
]
LONG_TEXTS = [f"{letter} " * 50 for letter in "bcdfghjklmnpqrstvwxz"] + ["😀" * 99]
LABELS = (["Positive", "Negative", "Negative", "Neutral"], ["nan", "negative", ""])
EDGE_CASE_SCORES = [
    "nan",
    "nan",
    "NAN",
    "0,5",
    "3.7e-05",
    " 0.25",
    "high",
    "1.5",
    "-3",
    "0",
    "-0.0",
    "1",
    "-1",
    "0.5d",
    "",
]

CATALOGUE_HEADER = "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver"
REVIEW_HEADER = (
    "App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity"
)
EDGE_CASE_LINES = [
    "",
    "   ",
    ",",
    ",,,,",
    ",,,NaN,",
    '"',
    '"cut, off',
    '"",""',
    "lonely",
]


def _random_name(rng: Random) -> str | None:
    return HOT_APP if rng.random() < 1 / 3 else rng.choice([*NAMES, None])


def _random_value(rng: Random, typical_values: list, edge_cases: list):
    return rng.choices(
        [rng.choice(typical_values), rng.choice(edge_cases), None], [74, 25, 1]
    )[0]


def _random_listing(rng: Random) -> dict:
    return {"app": _random_name(rng)} | {
        name: _random_value(rng, *LISTING_VALUES[name]) for name in LISTING_DETAILS
    }


def _random_text(rng: Random) -> str | None:
    sentence = ", ".join(rng.choices(WORDS, k=rng.randint(1, 6)))
    return (
        rng.choice(LONG_TEXTS)
        if rng.random() < 0.04
        else _random_value(rng, [sentence], EDGE_CASE_TEXTS)
    )


def _random_review(rng: Random) -> dict:
    return {
        "app": _random_value(
            rng,
            [_random_name(rng)],
            [_random_name(rng), "giant", "Gient", "App 1 ", "App", "Unlisted"],
        ),
        "translated_review": _random_text(rng),
        "sentiment": _random_value(rng, *LABELS),
        "sentiment_polarity": _random_value(
            rng, [f"{rng.uniform(-1, 1):.3f}"], EDGE_CASE_SCORES
        ),
        "sentiment_subjectivity": _random_value(
            rng, [f"{rng.random():.2f}"], [*EDGE_CASE_SCORES, "NaN"]
        ),
    }


def _csv_field(rng: Random, value: str | None) -> str:
    text = (value or "").replace("\n", " ").removesuffix("\\")
    if "," not in text and rng.random() < 0.9:
        return text
    return '"' + text.replace('"', rng.choice(['\\"', '\\"', '""'])) + '"'


def _csv_lines(rng: Random, records: list[dict]) -> list[str]:
    lines = list(EDGE_CASE_LINES)
    for record in records:
        fields = [_csv_field(rng, value) for value in record.values()]
        lines.append(
            ",".join(
                rng.choices(
                    [fields, fields[:-1], fields[:2], [*fields, "x"]], [90, 4, 2, 4]
                )[0]
            )
        )
    return rng.sample(lines, len(lines))


def _build_deliveries(
    rng: Random, header: str, records: list[dict], extra_files: dict[str, list[str]]
) -> list[dict]:
    *leading_columns, second_last, last = header.split(",")
    return archived_lines(
        {
            "plain.csv": [header, *_csv_lines(rng, records[::2]), header],
            "2024/swapped +%20ü.csv": [
                ",".join([*leading_columns, last, second_last]),
                *_csv_lines(rng, records[1::4]),
            ],
            "_renamed.csv": ['"Title",,x', *_csv_lines(rng, records[3::4])],
            "header only.csv": [header.upper().replace(" ", "_")],
        }
        | extra_files
    )


def _build_valid_deliveries(listings: list[dict]) -> dict[str, list[str]]:
    """Build catalogue files of complete records, reversing the column order in every other file."""
    rng = Random(0)
    complete_listings = [
        row for row in listings if all(row.values()) and '"' not in row["app"]
    ]
    files = {}
    for file_index in range(6):
        records = (
            [_csv_field(rng, value) for value in row.values()]
            for row in complete_listings[file_index * 25 :][:30]
        )
        rows = [CATALOGUE_HEADER.split(","), *records]
        files[f"sound {file_index}.csv"] = [
            ",".join(reversed(row) if file_index % 2 else row) for row in rows
        ]
    return files


def _build_receipts() -> list[dict]:
    """Build receipts covering tied arrivals, a late chunk, a null timestamp, unlogged files and a file with no lines."""
    chunks = [
        (4, at(days=1)),
        (3, at(days=2)),
        (2, at(days=2)),
        (1, at()),
        (1, at(days=5)),
        (0, None),
        (9, at()),
    ]
    return [
        {
            "receipt_id": receipt_id,
            "file_name": f"sound {file_index}.csv",
            "received_at": received_at,
        }
        for receipt_id, (file_index, received_at) in enumerate(chunks)
    ]


def _random_delay(rng: Random) -> timedelta:
    boundary_delays = [
        timedelta(hours=hours, microseconds=offset)
        for hours in (1, 24, 168)
        for offset in (0, 1)
    ]
    return _random_value(
        rng,
        [timedelta(seconds=5)],
        [*boundary_delays, timedelta(minutes=-3), timedelta(days=45)],
    ) or timedelta(0)


def _random_crawl(rng: Random, crawl_id: int) -> dict:
    crawled_at = at(days=rng.randint(55, 100), hours=rng.choice([0, 2]))
    fields = _random_listing(rng)
    payload = {"app": fields["app"], "removed": True} if rng.random() < 0.1 else fields
    return crawl(
        crawl_id,
        crawled_at=crawled_at,
        received_at=crawled_at + _random_delay(rng),
        **payload,
    )


def _random_feed_review(rng: Random, review_id: int) -> dict:
    # Day 69 is the start of US daylight saving time, when clocks skip an hour.
    day = rng.choice([69, 69, 76, rng.randint(50, 110), rng.randint(145, 180)])
    posted_at = at(
        days=day, minutes=15 * rng.randint(0, 40), microseconds=rng.choice([0, 0, 0, 1])
    )
    app = _random_name(rng)
    edge_case_scores = [
        None,
        0.0,
        -0.0,
        1.0,
        -1.0,
        1.5,
        *([math.nan, math.inf, -math.inf] if app in NAMES[:3] else []),
    ]
    return feed_review(
        review_id,
        app,
        None if rng.random() < 0.03 else posted_at,
        _random_value(rng, [rng.uniform(-1, 0.5)], edge_case_scores),
        received_at=posted_at + _random_delay(rng),
        translated_review=_random_text(rng),
        sentiment=_random_value(rng, *LABELS),
        sentiment_subjectivity=_random_value(
            rng, [rng.random()], [*edge_case_scores, math.nan]
        ),
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 6) + [rows[0]] * 30
    return rng.sample(all_rows, len(all_rows))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all raw tables. The output is deterministic for a given seed."""
    rng = Random(seed)
    listings, delivered_listings = (
        [_random_listing(rng) for _ in range(400)] for _ in range(2)
    )
    reviews, delivered_reviews = (
        [_random_review(rng) for _ in range(900)] for _ in range(2)
    )
    for rows in (reviews, delivered_reviews):
        rows += [
            dict.fromkeys(rows[0]),
            rows[0] | {"app": "App 3", "sentiment_polarity": "NaN"},
        ]
    return {
        "apps": _with_duplicates(rng, [*listings, dict.fromkeys(listings[0])]),
        "app_reviews": _with_duplicates(rng, reviews),
        "app_csv_lines": _build_deliveries(
            rng,
            CATALOGUE_HEADER,
            _with_duplicates(rng, delivered_listings),
            _build_valid_deliveries(listings),
        ),
        "review_csv_lines": _build_deliveries(
            rng, REVIEW_HEADER, _with_duplicates(rng, delivered_reviews), {}
        ),
        "csv_receipts": _build_receipts(),
        "app_feed": _with_duplicates(
            rng, [_random_crawl(rng, crawl_id) for crawl_id in range(-5, 400)]
        ),
        "review_feed": _with_duplicates(
            rng, [_random_feed_review(rng, review_id) for review_id in range(-5, 900)]
        ),
    }
