"""Synthetic test tables with skewed keys, latent user preferences and deliberately malformed records."""

import random
from datetime import timedelta

from tests.support import parse_utc

HOT_MOVIE, HOT_USER = 1, 1
UNLISTED_MOVIE, UNRATED_MOVIE = 900, 901
BIG_ID = 2**40
N_MOVIES, N_USERS, N_RATINGS = 40, 160, 6000
NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_MOVIES = [
    (-5, None, None),
    (0, "", ""),
    (BIG_ID, '"Quoted", with\nline break \\ (1901)', "drama"),
    (41, "2001: Two Years (1968) (1999)", " Drama"),
    (42, "A Range (2010-2013)", "Drama|Comedy"),
    (43, "Full Width (１９９４) 🎞", "Comedy|Drama"),
    (44, "  Not Yet Out (2030) ", None),
]


def _movies(rng: random.Random) -> list[tuple]:
    genres = ["Drama", "Comedy", "Comedy|Drama", "Space", "Heist|Space"]
    regular_movies = [
        (i, f"Movie {i} ({rng.randint(1985, 2012)})", rng.choice(genres))
        for i in range(1, N_MOVIES + 1)
    ]
    return [
        *regular_movies,
        *EDGE_CASE_MOVIES,
        (UNRATED_MOVIE, "Never Rated (1950)", "Lonely"),
    ]


def _ratings(rng: random.Random) -> list[tuple]:
    movie_ids = [
        *range(1, N_MOVIES + 1),
        *(movie[0] for movie in EDGE_CASE_MOVIES),
        UNLISTED_MOVIE,
    ]
    user_ids = [*range(1, N_USERS + 1), -3, BIG_ID]
    movie_params = {
        movie_id: [rng.gauss(0, 0.8) for _ in range(3)] for movie_id in movie_ids
    }
    user_params = {
        user_id: [rng.gauss(0, 0.8) for _ in range(3)] for user_id in user_ids
    }
    rows = []
    for _ in range(N_RATINGS):
        user_id = HOT_USER if rng.random() < 1 / 3 else rng.choice(user_ids)
        movie_id = rng.choices([HOT_MOVIE, 2, rng.choice(movie_ids)], [33, 18, 49])[0]
        (user_bias, *user_factors), (movie_bias, *movie_factors) = (
            user_params[user_id],
            movie_params[movie_id],
        )
        rating = (
            3.2
            + (user_bias + movie_bias) / 2
            + sum(a * b for a, b in zip(user_factors, movie_factors))
            + rng.gauss(0, 0.5)
        )
        rated_at = parse_utc("2011-01-01") + timedelta(days=rng.randrange(4 * 365))
        rows.append(
            (user_id, movie_id, min(max(round(rating * 2) / 2, 0.5), 5.0), rated_at)
        )
    rows += [(7, 3, 4.0, parse_utc("2012-06-01"))] * 60
    rows += [
        (1000 + i, rng.choice([5, 2000 + i]), 3.0, parse_utc("2013-03-03"))
        for i in range(60)
    ]
    rows += [(9, 3000 + i, 2.0, parse_utc("2014-03-03")) for i in range(30)]
    rows += [(10, 6, 3.5, parse_utc(f"{1960 + i}-07-01")) for i in range(12)]
    rows += [
        (2, 4, rating, parse_utc("2012-01-01"))
        for rating in (None, None, NAN, NAN, INFINITY, 0.0, 3.3, 9.0)
    ]
    rows += [
        (3, 4, 4.5, rated_at)
        for rated_at in (
            None,
            None,
            parse_utc("2012-12-31T23:59:59"),
            parse_utc("2013-01-01"),
        )
    ]
    rows += [(BIG_ID + 1, UNRATED_MOVIE, None, None)]
    return [(3 * i - 30, *row) for i, row in enumerate(rows)]


def _make_rating_lines(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    valid = [
        f"{rng.randint(1, 60)}::{rng.randint(30, 55)}::{rng.randint(1, 10) / 2:g}::{rng.randint(9 * 10**8, 10**9)}"
        for _ in range(700)
    ]
    existing = [
        f"{user_id}::{movie_id}::{rating}::{int(rated_at.timestamp())}"
        for _, user_id, movie_id, rating, rated_at in ratings[:40]
    ]
    edge_cases = [
        " 1 :: 30 :: 4.50 :: 0 ",
        "007::030::05::0000000001",
        "1::31::0.5::9999999999",
    ]
    invalid = [
        "",
        "::::::",
        "1::2::3",
        "1::2::3::4::",
        "user::movie::rating::time",
        "-1::2::3::4",
        "1:::2::3::4",
    ]
    invalid += [
        "1234567890123456789::2::3::4",
        "1::2::3,5::4",
        "1::2::.5::4",
        "1::2::４::4",
        "1::2::3.7::4",
    ]
    invalid += [
        "1::2::0::4",
        "1::2::5.5::4",
        "1::2::3::12345678901",
        "1::2::3::4\r",
        "1::2::3::\t4",
    ]
    return [
        (2 * i + 5, line)
        for i, line in enumerate(
            [*valid, *valid[:9], *existing, *edge_cases, *invalid, *invalid]
        )
    ]


def _make_movie_lines(movies: list[tuple]) -> list[tuple]:
    unchanged = [
        f"{movie_id}::{title}::{genres}" for movie_id, title, genres in movies[29:36]
    ]
    upserts = [
        f"{movie_id}::New {movie_id} ({1950 + movie_id})::{'Space' if movie_id % 2 else 'Drama'}"
        for movie_id in range(37, 52)
    ]
    edge_cases = [
        "",
        "x::Unreadable::Drama",
        "37::Second Try::Heist",
        " 52 ::a::b::c",
        "53:::a::b",
        "54::No Genres",
        "0",
    ]
    return list(
        enumerate(
            [
                *unchanged,
                *upserts,
                *edge_cases,
                '55::"Gamma" Tale, The (1999)::Comedy|Drama',
            ]
        )
    )


def _make_sheet_rows(rng: random.Random) -> list[tuple]:
    cells = [None] * 12 + [
        "",
        " ",
        "5",
        "4",
        " 3.5 ",
        "+2",
        "1.",
        ".5",
        "8",
        "-1",
        "3,5",
        "n/a",
        "NaN",
        "1e1",
    ]
    movie_ids = [
        *range(-5, N_MOVIES + 5),
        None,
        None,
        UNLISTED_MOVIE,
        UNRATED_MOVIE,
        BIG_ID,
    ]
    sheets = {
        sheet_id: [(rng.choice(movie_ids), rng.choice(cells)) for _ in range(35)]
        for sheet_id in (1, 2, 3, 7)
    }
    sheets[8] = [(rng.choice(movie_ids), rng.choice(cells)) for _ in range(150)]
    sheets[9] = [(movie_id, None) for movie_id in range(1, 20)]
    sheets[10] = [(movie_id, "10") for movie_id in range(1, 20)]
    sheets[11] = [(None, "4"), (UNRATED_MOVIE, "2")]
    return [
        (sheet_id, row_no, movie_id, rng.choice([f"As typed {row_no}", None]), cell)
        for sheet_id, rows in sheets.items()
        for row_no, (movie_id, cell) in enumerate(rows, start=1)
    ]


def _make_feed_rows(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    rows = []
    for i in range(400):
        received_at = parse_utc("2021-01-01") + timedelta(hours=i // 2)
        delay = timedelta(seconds=rng.choice([0, 0.5, -0.5, 60, 86_400 * 40]))
        rated_at = None if i % 50 == 0 else received_at - delay
        rating = rng.choice([1.0, 2.5, 3.0, 4.0, 4.5, 5.0] * 4 + [None, NAN])
        user_id = rng.choice([HOT_USER, rng.randint(150, 170)])
        movie_id = rng.choice([HOT_MOVIE, rng.randint(35, 50)])
        rows.append(
            (
                10**6 + i,
                user_id,
                UNRATED_MOVIE if i == 7 else movie_id,
                rating,
                rated_at,
                received_at,
            )
        )
    replays = [(*row, parse_utc("2021-01-05")) for row in ratings[:10]]
    return [*rows, *replays, *rng.sample(rows, 60)]


def _make_requests(rng: random.Random) -> list[tuple]:
    user_ids = [None, HOT_USER, 20, 99_999]
    movie_ids = [HOT_MOVIE, -5, 42, 44, UNLISTED_MOVIE, UNRATED_MOVIE, 99_999]
    timestamps = [None, parse_utc("2020-12-31T23:59:59"), parse_utc("2013-02-01")]
    return [
        (
            request_id,
            rng.choice(user_ids),
            rng.choice(movie_ids),
            rng.choice(timestamps),
        )
        for request_id in range(120)
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for all seven input tables."""
    rng = random.Random(11)
    movies, ratings = _movies(rng), _ratings(rng)
    return {
        "movies": movies,
        "ratings": ratings,
        "rating_lines": _make_rating_lines(rng, ratings),
        "movie_lines": _make_movie_lines(movies),
        "rating_sheets": _make_sheet_rows(rng),
        "rating_feed": _make_feed_rows(rng, ratings),
        "rating_requests": _make_requests(rng),
    }
