"""Generate a small feed covering the edge cases its schemas allow. All values, valid or corrupt, are synthetic."""

import json
from datetime import timedelta
from random import Random

from starsift.sources.json_feed import FEED_FIELDS
from tests.support import LEXICON_ROWS, utc

WORDS = (
    "good great okay bad terrible pretty plain very barely not no never isn't NOT Good a'b'c the a it motor "
    "smell noisy rattles shipping box plastic because refund price café 👍 . . , ! ? ; - 42"
).split()
LONG_TEXTS = [
    f"Text {n}: the motor rattles and the smell is terrible. " * 2 for n in range(6)
]
EDGE_CASE_VALUES = {
    "reviewer_id": [None, "", " U1", "u1", "Ü", "😀", "\uffff"],
    "asin": [None, "", "p1", "P1 ", "😀", "\uffff"],
    "review_text": [
        None,
        "",
        " \t\n\v\f\r",
        "\xa0",
        "  Not\tvery\n\ngood  ",
        "x" * 3000 + " bad",
    ],
    "summary": [None, "", "  ", " padded ", "\ttab\t", "😀", "\uffff"],
    "overall": [
        None,
        0.0,
        6.0,
        -1.0,
        0.9,
        4.5,
        5.9,
        1e10,
        float("nan"),
        float("inf"),
        -0.5,
    ],
    "helpful": [None, [], [None, 1], [-1, 0], [2**31, 2**31], [2**31 - 1], [1, 2, 3]],
    "review_time": [
        *(
            None,
            "",
            "junk",
            "02 30, 2023",
            "2023-03-09",
            " 3 9, 2023",
            "3 9, 23",
            "3 9, 2023\n",
            "٣ 9, 2023",
        ),
        *(
            "1 1, 2025",
            "1 2, 2025",
            "01 01, 2999",
            "1 1, 2021",
            "12 31, 1969",
            "10 10, 1582",
            "2 29, 2024",
        ),
    ],
    "unix_review_time": [None, 0, -5, 1, 1735775999, 1735776000, 1678320000000],
    "verified": [None, "", "maybe", " TRUE\t", "Y", "0", "no", "\xa0true"],
    "title": [None, "", " ", "unknown", "Unknown", " Kettle "],
    "category": [None, "", " Toys ", "CAFÉ", "a=b/c"],
}
EDGE_CASE_LINES = [
    *(
        "",
        "   ",
        "{",
        "not json",
        "null",
        "42",
        "[]",
        '[{"asin": "P1"}]',
        "{}",
        "{'asin': 'P1'}",
    ),
    *(
        '{"asin": "P1"} trailing',
        '{"asin": "P1"}{"asin": "P2"}',
        '{"asin": "P1"},{"asin": "P2"}',
    ),
    *(
        '{"asin": "P1",}',
        '{"overall": NaN}',
        '{"summary": "raw\ttab"}',
        '{"overall": 04}',
    ),
    '{"asin": "P1", "asin": 7, "ASIN": "other", "a.b": null, "say \\"hi\\"": {"asin": "inner"}}',
    '  { "overall" : "4.0", "unixReviewTime": "1678320000", "verified": false, "summary": 12 }  ',
    '{"overall": "five", "helpful": "2 of 3", "title": ["list"], "reviewText": "[kept] {too}", "asin": {}}',
    '{"overall": true, "helpful": [null, 2], "unixReviewTime": 1.5, "reviewText": "a\\nb \\u00e9 \\\\"}',
]


def generate_edge_case_tables(seed=7, size=900):
    """Generate rows for all feed tables, heavily skewed towards one reviewer, one product and one review."""
    rng = Random(seed)
    records = _generate_records(rng, size)
    return {
        "raw_reviews": records,
        "review_changes": _generate_changes(rng, records),
        "review_lines": _generate_lines(rng, records),
        "product_listings": _generate_listings(rng),
        "erasure_requests": [
            {
                "request_id": request_id,
                "reviewer_id": reviewer_id,
                "requested_at": utc(2024, 1, 1),
            }
            for request_id, reviewer_id in enumerate(
                ["U1", "U1", "U2", "", None, "nobody"]
            )
        ],
        "sentiment_lexicon": [
            *LEXICON_ROWS,
            {"word": "!", "polarity": 5},
            {"word": "o'k\\", "polarity": 9},
        ],
        "theme_keywords": [
            {"theme": theme, "theme_rank": rank, "phrase": phrase}
            for theme, rank, phrase in [
                *[
                    ("noise", 2, "NOISY"),
                    ("noise", 2, "NOISY"),
                    ("noise", 5, "rattles"),
                    ("Engine", 2, "motor"),
                ],
                *[
                    ("coffee", 1, "CAFÉ"),
                    ("marks", 3, ". ."),
                    ("marks", 3, "?"),
                    ("padded", 4, " a "),
                ],
                *[
                    ("nothing", 0, ""),
                    ("nothing", 0, None),
                    ("long", 1, "the smell is terrible"),
                    ("up", 9, "👍"),
                ],
            ]
        ],
        "quality_rules": _generate_rules(),
    }


def _record(rng):
    day = utc(2022, 11, 25) + timedelta(
        days=rng.choice([0, 35, 70, 105, 398, 430]) + rng.randrange(5)
    )
    delay_days = rng.choice([0, 0, 0, 0, -1, 7, 8, 400])
    sentence = " ".join(rng.choices(WORDS, k=rng.randint(1, 14)))
    record = {
        "reviewer_id": "BUSY" if rng.random() < 0.33 else f"U{rng.randrange(40)}",
        "asin": "POPULAR" if rng.random() < 0.33 else f"P{rng.randrange(14)}",
        "review_text": rng.choice(LONG_TEXTS) if rng.random() < 0.03 else sentence,
        "summary": rng.choice(WORDS),
        "overall": float(
            rng.choice([1, 1, 2, 5] if day.month % 2 else [2, 3, 4, 5, 5])
        ),
        "helpful": [rng.randrange(5), 5],
        "review_time": day.strftime("%m %d, %Y"),
        "unix_review_time": int(day.timestamp()),
        "verified": rng.choice(["true", "false"]),
        "title": rng.choice(["Kettle", "Lamp", None]),
        "category": rng.choice(["toys", "Kitchen"]),
        "source_file": f"file-{rng.randrange(4)}.json",
        "received_at": day
        + timedelta(
            days=delay_days,
            minutes=30 * rng.randrange(9),
            microseconds=rng.randrange(2),
        ),
    }
    return _inject_edge_cases(rng, record, 0.04)


def _inject_edge_cases(rng, record, probability, columns=tuple(EDGE_CASE_VALUES)):
    return record | {
        name: rng.choice(EDGE_CASE_VALUES[name])
        for name in columns
        if rng.random() < probability
    }


def _generate_duplicate(rng, original):
    mutable_cols = (
        "summary",
        "overall",
        "helpful",
        "review_time",
        "verified",
        "title",
        "category",
    )
    other = _record(rng)
    updates = {
        name: other[name]
        for name in (*mutable_cols, "source_file", "received_at")
        if rng.random() < 0.3
    }
    return _inject_edge_cases(rng, original | updates, 0.05, mutable_cols)


def _generate_records(rng, size):
    records = [_record(rng) for _ in range(size)]
    records += [_generate_duplicate(rng, rng.choice(records)) for _ in range(size // 3)]
    records += [_generate_duplicate(rng, records[0]) for _ in range(size // 3)]
    records += [_record(rng) | dict.fromkeys(EDGE_CASE_VALUES) for _ in range(5)]
    rng.shuffle(records)
    return records


def _generate_changes(rng, records):
    changes = []
    for change_id in range(len(records) // 5):
        record = (
            _generate_duplicate(rng, rng.choice(records[:150]))
            if change_id % 4
            else _record(rng)
        )
        delay = timedelta(
            hours=rng.choice([-1, 0, 5, 720]), microseconds=rng.randrange(2)
        )
        change_type = rng.choice(["upsert", "upsert", "upsert", "delete", "UPSERT", ""])
        changes.append(
            record
            | {
                "change_id": change_id,
                "change_type": change_type,
                "changed_at": record["received_at"] + delay,
            }
        )
    return changes + rng.choices(changes, k=20)


def _generate_lines(rng, records):
    def to_json(record):
        payload = {name: record[column] for name, (column, _) in FEED_FIELDS.items()}
        return json.dumps(
            {name: value for name, value in payload.items() if value is not None}
        )

    file_names = ["a.json", "b.json.gz", "with space+plus%20.json", "ünï=1.json.gz"]
    lines = [
        (rng.choice(file_names), line)
        for line in [*map(to_json, records[:300]), *EDGE_CASE_LINES, *EDGE_CASE_LINES]
    ]
    lines += [
        ("blank.json", ""),
        ("broken.json", "{"),
        ("stars.json", '{"asin": "P1", "stars": 4}'),
    ]
    return [
        {"line_id": n, "source_file": name, "line_text": line}
        for n, (name, line) in enumerate(lines)
    ]


def _generate_listings(rng):
    listings = [
        {
            "asin": "POPULAR" if rng.random() < 0.33 else f"P{rng.randrange(3, 20)}",
            "title": rng.choice(
                ["Kettle", "Kettle", " Kettle ", "kettle", "Lamp", "", " ", None]
            ),
            "brand": rng.choice(["Acme", " ACME ", "Bolt", "Unknown", "", None]),
            "variant_of": rng.choice([None] * 60 + ["", "P3", "P4", "UNLISTED"]),
            "crawled_at": utc(2022, 11, 26)
            + timedelta(days=35 * rng.randrange(26), hours=rng.choice([0, 23])),
        }
        for _ in range(200)
    ]
    variant_chain = rng.sample(range(100), 100)
    listings += [
        {"asin": f"C{child}", "variant_of": f"C{parent}", "crawled_at": utc(2023, 1, 1)}
        for child, parent in [
            *zip(variant_chain, variant_chain[1:]),
            (variant_chain[-1], variant_chain[50]),
            (500, 500),
        ]
    ]
    return [
        listing | {"listing_id": listing_id}
        for listing_id, listing in enumerate(listings)
    ]


def _generate_rules():
    rules = [
        ("asin", "not_null", {"max_fail_rate": 0.5}),
        ("helpful", "not_null", {}),
        ("received_at", "not_null", {}),
        (
            "overall",
            "range",
            {"min_value": 1.0, "max_value": 5.0, "max_fail_rate": 0.001},
        ),
        ("overall", "range", {}),
        ("unix_review_time", "range", {"min_value": 0.5}),
        ("summary", "length", {"min_value": 1.0, "max_value": 1.0}),
        ("verified", "one_of", {"allowed_values": ["true", "false", None]}),
        ("category", "one_of", {}),
        ("ASIN", "not_null", {}),
        ("asin", "range", {"min_value": 1.0}),
        ("overall", "one_of", {"allowed_values": ["5"]}),
        ("asin", "unique", {}),
    ]
    return [
        {"rule_id": rule_id, "field_name": field_name, "check_type": check_type}
        | params
        for rule_id, (field_name, check_type, params) in enumerate(rules)
    ]
