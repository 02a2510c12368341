"""Small edge-case tables with extreme ids, hot keys, duplicates, ties and malformed fields, all allowed as input.

All lines and records, including the corrupted ones, are synthetic test data.
"""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import write_tables

BOOKS = [0, 1, -1, 2**63 - 1, -(2**63), 2**31, 2**32 + 1, *range(100, 130)]
READERS = [1, 0, -7, 2**63 - 1, -(2**63), 2**32 + 1, 2**53, 2**53 + 1, *range(110, 150)]
MODELS = [
    "a",
    "A",
    "a ",
    "",
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "\N{GRINNING FACE}",
    "\N{REPLACEMENT CHARACTER}",
]
# Falls in the daylight saving gap of the test session's time zone.
START = datetime(2025, 3, 9, 2, 30)

_MULTIBYTE_CHARS = "\N{EURO SIGN}\N{CYRILLIC CAPITAL LETTER ZHE}\N{GRINNING FACE}"
_ISBNS = [
    *(
        "034545104X",
        "0345451040",
        "9780345451040",
        "9780345459999",
        "12X",
        "12x",
        "0-345-4510",
        " '42'\t",
        "1 2",
    ),
    *(
        _MULTIBYTE_CHARS,
        "\N{NO-BREAK SPACE}7",
        "\x1c7",
        "\x007",
        "000000000",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "",
        " ",
        "''",
    ),
]
_NUMBERS = [
    *(
        "+3",
        "-0",
        "007",
        "1,0",
        " 4 ",
        "\N{EM SPACE}5\x85",
        "\x1f5",
        "5\n",
        "7.5",
        "1e1",
        "",
        "-",
        "1 1",
        "0x1",
    ),
    *("2147483648", "9223372036854775808", "\N{FULLWIDTH DIGIT ONE}", "1_0", "NULL"),
]
_TITLES = [
    *(
        "Same",
        "Same",
        "same",
        "",
        "  padded\N{IDEOGRAPHIC SPACE}",
        "Salt &amp; Stone",
        "Reader's \\ Atlas",
    ),
    *(
        "\N{GRINNING FACE}",
        "\N{REPLACEMENT CHARACTER}",
        "\x1cunit",
        "two\rlines",
        "x" * 3000,
    ),
]
_FEATURES = [
    "1.",
    "-.5",
    "+1.0e+00",
    " 1\t",
    "-0",
    "1e-999",
    "1e999",
    "?",
    "",
    "NaN",
    "Infinity",
    "1d",
    "0x1p0",
    ".",
]
_SPECIAL_DOUBLES = [None, math.nan, math.inf, -math.inf, -0.0]


def write_edge_case_tables(output_dir: Path) -> str:
    random = Random(7)
    checks = _site_checks(random)
    return write_tables(
        output_dir,
        rating_lines=_make_line_rows(random, _rating_lines(random)),
        book_lines=_make_line_rows(random, _book_lines(random)),
        site_lines=_make_line_rows(random, _site_lines(random)),
        rating_events=_with_duplicates(random, _rating_events(random)),
        score_requests=[
            (i - 50, *_random_pair(random), _random_timestamp(random))
            for i in range(200)
        ]
        + [(999, 5, 5, START)],
        rating_predictions=_with_duplicates(random, _predictions(random)),
        site_checks=checks,
        site_verdicts=_with_duplicates(
            random, _verdicts(random, [row[0] for row in checks])
        ),
    )


def _skewed_choice(random: Random, values: list):
    """Return a random value, skewed toward the start of the list."""
    return values[int(len(values) * random.random() ** 3)]


def _maybe_replace(random: Random, value, replacements: list):
    return random.choice(replacements) if random.random() < 0.08 else value


def _random_pair(random: Random) -> tuple:
    return _maybe_replace(
        random, _skewed_choice(random, BOOKS), [None]
    ), _maybe_replace(random, _skewed_choice(random, READERS), [None])


def _random_timestamp(random: Random) -> datetime:
    return START + timedelta(
        hours=24 * random.randrange(-12, 30), microseconds=random.choice([0, 0, 0, 1])
    )


def _make_line_rows(random: Random, lines: list[str]) -> list[tuple]:
    lines = [*lines, None, "", ";", ";;", ",", " ", "no separator"]
    random.shuffle(lines)
    rows = [
        (2**40 * (i - 9), random.choice(["a.csv", "A.csv", ""]), line)
        for i, line in enumerate(lines)
    ]
    random.shuffle(rows)
    return rows


def _with_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    rows = [*rows, *random.choices(rows, k=len(rows) // 10), *[rows[0]] * 60]
    random.shuffle(rows)
    return rows


def _rating_lines(random: Random) -> list[str]:
    lines = ['"User-ID";"ISBN";"Book-Rating"', "1;uncatalogued;3;surplus"]
    for _ in range(1200):
        user_id = _maybe_replace(random, _skewed_choice(random, READERS), _NUMBERS)
        rating = _maybe_replace(random, random.randint(-1, 10), _NUMBERS)
        lines.append(
            f'"{user_id}";"{_skewed_choice(random, _ISBNS)}";"{rating}"{_maybe_replace(random, "", [",,,", ";more"])}'
        )
    for isbn, ratings in {
        "501": [10] * 101,
        "502": [9] * 100,
        "503": [4] * 105 + [5] * 7,
        "504": [10] * 102,
    }.items():
        lines += [f"{user_id};{isbn};{value}" for user_id, value in enumerate(ratings)]
    return lines


def _book_lines(random: Random) -> list[str]:
    isbns = [
        *(_skewed_choice(random, _ISBNS) for _ in range(70)),
        "501",
        "502",
        "503",
        "504",
        "unrated",
    ]
    return [
        '"ISBN";"Book-Title"',
        *(f'"{isbn}";"{random.choice(_TITLES)}";"Author"' for isbn in isbns),
    ]


def _features(random: Random) -> list[float]:
    ternary_features = [random.choice([-1.0, 0.0, -0.0, 1.0]) for _ in range(24)]
    higher_cardinality_features = [
        float(random.randint(-1, 2)),
        float(random.randint(-2, 2)),
        round(random.gauss(0, 1), 2),
    ]
    return [
        *ternary_features,
        *higher_cardinality_features,
        0.1,
        random.choice([-3.0, 5.0]),
        random.choice([0.0, 1e-7]),
    ]


def _label(features: list[float]) -> float:
    return float(features[0] + (features[24] in (-1, 2)) > 0)


def _site_lines(random: Random) -> list[str]:
    lines = []
    for _ in range(300):
        features = _features(random)
        fields = [
            *map(str, features),
            _maybe_replace(
                random, "1" if _label(features) else "-1", ["0", "1.0", " 1", "+1", ""]
            ),
        ]
        index = random.randrange(30)
        fields[index] = _maybe_replace(
            random, _maybe_replace(random, fields[index], _FEATURES), _FEATURES
        )
        lines.append(
            ",".join(_maybe_replace(random, fields, [fields[1:], [*fields, "surplus"]]))
        )
    return lines


def _rating_events(random: Random) -> list[tuple]:
    pairs = [(0, 1), *(_random_pair(random) for _ in range(1800))]
    # Two isolated components: a long chain, and a pair whose book id is also a user id elsewhere, and vice versa.
    pairs += [(900 - step // 2, 700 + (step + 1) // 2) for step in range(40)] + [
        (140, 100)
    ]
    events = []
    for i, pair in enumerate(pairs):
        received_at = _random_timestamp(random)
        rated_at = _maybe_replace(
            random,
            received_at - timedelta(hours=24),
            [None, _random_timestamp(random), datetime(1969, 12, 31, 23)],
        )
        rating = _maybe_replace(random, random.randint(0, 10), [None, -4, 20])
        events.append((2**50 * (i - 900), *pair, rating, rated_at, received_at))
    return events


def _predictions(random: Random) -> list[tuple]:
    rows = [
        (-1, "a", 0, 1, 2.5, START),
        (-2, "never usable", 0, 1, math.nan, START),
        (-3, "no match", 5, 5, 1.0, START),
    ]
    for i in range(500):
        prediction = _maybe_replace(
            random, random.randint(-4, 24) / 2, _SPECIAL_DOUBLES
        )
        rows.append(
            (
                i,
                _skewed_choice(random, MODELS),
                *_random_pair(random),
                prediction,
                _random_timestamp(random),
            )
        )
    return rows


def _site_checks(random: Random) -> list[tuple]:
    rows = []
    for i in range(300):
        features = _features(random)
        edge_case_features = [
            None,
            [],
            features[1:],
            [*features, 1.0],
            *([value, *features[1:]] for value in _SPECIAL_DOUBLES),
        ]
        label = _maybe_replace(random, _label(features), [*_SPECIAL_DOUBLES, 2.0])
        rows.append(
            (
                2**54 * (i - 150) + 1,
                _maybe_replace(random, features, edge_case_features),
                label,
                _random_timestamp(random),
            )
        )
    return rows


def _verdicts(random: Random, site_ids: list[int]) -> list[tuple]:
    rows = [
        (-1, "a", site_ids[0], 1.0, 0.0, 0.5, START + timedelta(days=99)),
        (-2, "never decided", 5, None, 1.0, None, START),
        (-3, "one class", site_ids[1], 1.0, 1.0, 0.5, START),
        (-4, "always wrong", site_ids[1], 0.0, 3.0, 0.5, START),
    ]
    for i in range(700):
        actual, predicted = (
            _maybe_replace(
                random, random.choice([0.0, 1.0]), [*_SPECIAL_DOUBLES, 2.0, -1.0]
            )
            for _ in range(2)
        )
        score = _maybe_replace(random, random.randint(0, 40) / 40, _SPECIAL_DOUBLES)
        model = _skewed_choice(random, MODELS)
        site_id = _skewed_choice(random, site_ids)
        rows.append(
            (i, model, site_id, actual, predicted, score, _random_timestamp(random))
        )
    return rows
