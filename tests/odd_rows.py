"""Small input tables covering the edge cases that the jobs must handle.

All rows are synthetic, and the malformed lines are intentional.
"""

import math
import random
from datetime import datetime, timedelta

SMALLEST_ID, GREATEST_ID = -(2**63), 2**63 - 1
HOT_USER, HOT_GAME = 7, 3
UNLISTED_GAME = 900
GAME_WITHOUT_HOURS = 30
GAME_WITHOUT_LABELS = 31
TWIN_GAMES = (32, 33)
USER_OF_UNLISTED_GAMES = 500
USER_WITHOUT_HOURS = 501

_LISTED_GAMES = [SMALLEST_ID, *range(40), GREATEST_ID]
_COMMON_GAMES = [SMALLEST_ID, *range(32), UNLISTED_GAME, GREATEST_ID]
_TITLES = [
    None,
    "",
    " padded ",
    "Twin",
    "Twin",
    'Say "hi", then\nleave',
    "back\\slash",
    "影の塔",
    "x" * 5000,
]
_EDGE_CASE_DATES = [
    "2020-02-29",
    "2021-02-29",
    "2020-1-5",
    " 2020-01-05",
    "05/01/2020",
    "2020-01-05 10:00",
    "0001-01-01",
    "",
]
_START = datetime(2025, 1, 1)


def generate_all_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    reviews = _reviews(rng)
    return {
        "reviews": reviews,
        "games": _generate_games(rng),
        "user_accounts": [
            (user_id, user_id or None, None) for user_id in (*range(90), GREATEST_ID)
        ],
        "liked_games": _generate_liked_games(rng),
        "api_requests": _generate_api_requests(rng),
        "review_updates": _generate_review_updates(
            rng, [review[0] for review in reviews]
        ),
        "review_lines": _generate_review_lines(rng),
        "catalog_lines": _generate_catalog_lines(rng),
        "metadata_lines": list(enumerate(_METADATA_LINES)),
    }


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _generate_review(
    rng: random.Random, user_id: int | None, app_id: int | None
) -> tuple:
    hours = rng.lognormvariate(2.5, 1.5)
    is_recommended = rng.random() < (0.9 if hours > 8 else 0.3)
    has_hours = app_id != GAME_WITHOUT_HOURS and user_id != USER_WITHOUT_HOURS
    return (
        user_id,
        app_id,
        _maybe_edge_case(
            rng,
            f"202{rng.randrange(3)}-0{rng.randint(1, 3)}-1{rng.randrange(10)}",
            None,
            *_EDGE_CASE_DATES,
        ),
        (
            _maybe_edge_case(
                rng, hours, None, math.nan, 0.0, -0.0, -1.0, 1.0, 5.0, 20.0, 100.0
            )
            if has_hours
            else None
        ),
        _maybe_edge_case(rng, rng.choice([0, 0, 0, 1, 4]), None, 900),
        _maybe_edge_case(rng, rng.choice([0, 0, 0, 0, 1]), None, -2),
        (
            None
            if app_id == GAME_WITHOUT_LABELS
            else _maybe_edge_case(rng, is_recommended, None)
        ),
    )


def _generate_random_review(rng: random.Random) -> tuple:
    user_id = rng.choice([HOT_USER, rng.randrange(60), rng.randrange(200)])
    app_id = rng.choice([HOT_GAME, *rng.choices(_COMMON_GAMES, k=2)])
    return _generate_review(
        rng,
        _maybe_edge_case(rng, user_id, None, GREATEST_ID),
        _maybe_edge_case(rng, app_id, None, *range(34, 46)),
    )


def _reviews(rng: random.Random) -> list[tuple]:
    rows = [_generate_random_review(rng) for _ in range(1500)]
    rows += [
        _generate_review(rng, USER_OF_UNLISTED_GAMES, UNLISTED_GAME) for _ in range(5)
    ]
    rows += [_generate_review(rng, USER_WITHOUT_HOURS, app_id) for app_id in range(5)]
    rows += [
        (user_id, app_id, "2020-01-01", 2.0**user_id, 0, 0, user_id > 2)
        for user_id in range(10)
        for app_id in TWIN_GAMES
    ]
    rows += rows[:30]
    review_ids = [SMALLEST_ID, GREATEST_ID, *rng.sample(range(10_000), len(rows) - 2)]
    return [(review_id, *row) for review_id, row in zip(review_ids, rows)]


def _generate_game(rng: random.Random) -> tuple:
    return (
        *(_maybe_edge_case(rng, rng.random() < 0.6, None) for _ in range(3)),
        _maybe_edge_case(rng, rng.randint(20, 100), None, 0),
        _maybe_edge_case(
            rng,
            rng.choice([49, 50, 99, 100, *rng.sample(range(100, 90_000), 8)]),
            None,
            0,
            -5,
        ),
        _maybe_edge_case(rng, rng.choice([0.0, 4.99, 19.99, 59.99]), None, math.nan),
        _maybe_edge_case(rng, rng.choice([0.0, 0.0, 50.0]), None, math.nan),
    )


def _generate_games(rng: random.Random) -> list[tuple]:
    shared_attributes = (True, False, True, 95, 70_000, 9.99, 0.0)
    titles = [*_TITLES, *(f"Game {app_id}" for app_id in _LISTED_GAMES[len(_TITLES) :])]
    return [
        (
            app_id,
            title,
            *(shared_attributes if app_id in TWIN_GAMES else _generate_game(rng)),
        )
        for app_id, title in zip(_LISTED_GAMES, titles)
    ]


def _generate_liked_games(rng: random.Random) -> list[tuple]:
    app_ids_by_request = {
        request_id: rng.choices(_COMMON_GAMES, k=rng.randint(1, 5))
        for request_id in range(25)
    }
    app_ids_by_request |= {
        100: [None],
        101: [12345, None],
        102: [TWIN_GAMES[0], TWIN_GAMES[0]],
        103: [*_LISTED_GAMES, *range(40, 46), UNLISTED_GAME],
        104: _LISTED_GAMES[5:],
        SMALLEST_ID: [TWIN_GAMES[1], None, 12345] * 40,
    }
    return [
        (request_id, app_id)
        for request_id, app_ids in app_ids_by_request.items()
        for app_id in app_ids
    ]


def _generate_api_requests(rng: random.Random) -> list[tuple]:
    payloads = [
        ",".join(map(str, rng.choices(_COMMON_GAMES, k=rng.randint(1, 4))))
        for _ in range(20)
    ]
    payloads += [
        None,
        "",
        " ",
        "32,",
        "32;33",
        "32,x",
        "+32, 033 ,\t-1\r\n",
        str(2**63),
        str(SMALLEST_ID),
        "٣٢",
        "12345",
    ]
    rows = [
        (request_id, _START + timedelta(minutes=rng.randrange(200)), payload)
        for request_id, payload in enumerate(payloads)
    ]
    # This local time falls in the daylight saving time gap in many time zones.
    rows.append((99, datetime(2025, 3, 30, 2, 30), "32"))
    return rng.sample(rows * 2, 2 * len(rows))


def _generate_review_updates(rng: random.Random, review_ids: list[int]) -> list[tuple]:
    target_ids = [
        *review_ids[:60],
        *review_ids[1500:1505],
        *range(20_000, 20_060),
        *[review_ids[0]] * 60,
    ]
    rows = [
        (
            update_id,
            _START + timedelta(hours=rng.randrange(3)),
            review_id,
            *_generate_random_review(rng),
        )
        for update_id, review_id in enumerate(target_ids * 2)
    ]
    return rng.sample(rows + rows[:20], len(rows) + 20)


def _generate_review_lines(rng: random.Random) -> list[tuple]:
    lines = [
        f"{rng.randrange(30)},{n},3,2020-01-1{n % 10},{n}.5,0,1,true" for n in range(40)
    ]
    lines += [
        "review_id,user_id,app_id,date,hours,helpful,funny,is_recommended",
        " review_id ,cut",
        None,
        "",
        "   ",
        " 50 , 1 , 3 , 2020-01-01 , -0.5 , -1 , 007 , FaLsE ",
        "51,,,,,,,",
        ",1,3,2020-01-01,1,0,0,true",
        "52,1,3,2020-01-01,1,0,0",
        "53,1,3,2020-01-01,1,0,0,true,",
        f"{2**63},1,3,2020-01-01,1,0,0,true",
        *(
            f"54,1,3,2020-01-01,{hours},0,0,true"
            for hours in ("1e3", "NaN", "1.", ".5", "+1", "\t1")
        ),
        *(
            f"55,1,3,{day},1,0,0,true"
            for day in ("2021-02-29", "2020-1-05", "2020-01-05T00")
        ),
        *(f"56,1,3,2020-01-01,1,0,0,{label}" for label in ("yes", "1", "t", "true\n")),
    ]
    return [
        (line_id, rng.choice(["a.csv", "A.csv", "b.csv"]), line)
        for line_id, line in enumerate(lines)
    ]


def _generate_catalog_lines(rng: random.Random) -> list[tuple]:
    lines = [
        f"{rng.choice([1, 2, 3, UNLISTED_GAME, 777])},Game,true,false,,{n},{200 + n},9.99,0"
        for n in range(25)
    ]
    lines += [
        "app_id,title,win,mac,linux,positive_ratio,user_reviews,price_final,discount",
        None,
        " ",
        '4,"Say ""hi"", then\nleave\\","TRUE", false ,"",80," 500 ",0,10.5',
        '5," padded ",,,,,,,',
        '6,"",true,true,true,1,1,1,1',
        '7,"unclosed,true,true,true,1,1,1,1',
        '7,bare " quote,true,true,true,1,1,1,1',
        '7,"closed" early,true,true,true,1,1,1,1',
        "7,bare, comma,true,true,true,1,1,1,1",
        "7,Game,true,true,true,1.5,1,1,1",
        ",Game,true,true,true,1,1,1,1",
        '8,"' + 'long ""title"" ' * 5000 + '",true,true,true,1,150,1,1',
    ]
    return [
        (line_id, _START + timedelta(days=rng.randrange(3)), line)
        for line_id, line in enumerate(lines)
    ]


_METADATA_LINES = [
    '{"app_id": 1, "description": " caf\\u00e9 影 ", "tags": ["RPG", "rpg", "RPG"], "other": {"app_id": "x"}}',
    '{"app_id": 2}',
    ' {"app_id": 2, "description": null, "tags": null} ',
    '{"app_id": -3, "description": "", "tags": []}',
    f'{{"app_id": {GREATEST_ID}}}',
    f'{{"app_id": {2**63}}}',
    '{"app_id": "4"}',
    '{"app_id": 4.0}',
    '{"App_Id": 4}',
    '{"app_id": 4, "description": 5}',
    '{"app_id": 4, "tags": "RPG"}',
    '{"app_id": 4, "tags": ["RPG", 5]}',
    '{"app_id": 4, "tags": ["RPG", null]}',
    '{"app_id": 4, "description": "cut',
    '{"app_id": 4} trailing',
    '{"app_id": 4}, {"app_id": 5}',
    '[{"app_id": 4}]',
    "{'app_id': 4}",
    "null",
    "",
    None,
]
