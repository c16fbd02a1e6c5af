"""Small edge-case tables covering ties, boundary values, nulls, duplicates and hot keys."""

import random
from datetime import datetime, timedelta
from math import inf, nan

HOTSPOT_LOCATION = (2.5, -1.25)
INVALID_COORDINATES = [
    (None, 1.0),
    (1.0, None),
    (None, None),
    (nan, 0.0),
    (0.0, inf),
    (-inf, nan),
    (1e9 + 1, 0.0),
]

# Synthetic input lines, most of them intentionally malformed.
EDGE_CASE_POINT_LINES = [
    *(
        None,
        "",
        " \t ",
        "\x0b\x0c",
        "\xa0",
        "x,y",
        "1,",
        ",",
        "1",
        "1,2,3",
        "1;2",
        "1 2,3",
        ".,1",
        "1e,2",
    ),
    *(
        "nan,1",
        "1,Infinity",
        "1.5d,2",
        "0x10,1",
        '"1","2"',
        "\u22121,2",
        "\u0661,2",
        "--1,2",
        "1_0,2",
    ),
    *(
        "1e999,0",
        "0,-1000000000.5",
        "1e9,-1e9",
        "+1.,.5",
        "007,2E-3",
        " 1 ,\t2\r",
        "1,2\n",
        "-0,1e-999",
    ),
    "1,2" * 2000,
    "0." + "3" * 3000 + ",1",
]
EDGE_CASE_ITEM_LINES = [
    *(
        None,
        "",
        " ",
        "-",
        "+",
        "12.0",
        "1e3",
        "0x1f",
        "1 2",
        "7L",
        "\u0667",
        "1_000",
        "9" * 3000,
    ),
    *(
        str(2**63),
        str(-(2**63) - 1),
        str(2**63 - 1),
        str(-(2**63)),
        "+7",
        "-0",
        "\t7 \r\n",
        "0" * 3000 + "7",
    ),
]


def _places(rng: random.Random) -> list[tuple]:
    integer_grid = [(float(i), float(j)) for i in range(-3, 4) for j in range(-3, 4)]
    half_step_grid = [(20 + i / 2, j / 2) for i in range(6) for j in range(6)]
    gaussian_cluster = [
        (round(rng.gauss(-15, 1.2), 2), round(rng.gauss(8, 1.2), 2)) for _ in range(150)
    ]
    collinear_chain = [(40 + 0.3 * step, -20.0) for step in range(24)]
    uniform_noise = [(rng.uniform(-60, 60), rng.uniform(-60, 60)) for _ in range(40)]
    duplicates = (
        [(70.0, 70.0)] * 5
        + [(80.0, 80.0)] * 6
        + [(-0.0, 0.0), (0.0, -0.0), (-0.0, 1.0)]
    )
    distant_points = [(1e9, -1e9), (-99999.0, -99999.0), (-99999.0, -99999.0)]
    locations = (
        integer_grid
        + half_step_grid
        + gaussian_cluster
        + collinear_chain
        + uniform_noise
        + duplicates
        + distant_points
    )
    locations += [HOTSPOT_LOCATION] * (len(locations) // 2) + INVALID_COORDINATES
    rng.shuffle(locations)
    return locations


def _random_timestamp(rng: random.Random) -> datetime | None:
    """Return a random timestamp, covering gaps between dates, window boundaries and nulls."""
    day = datetime(2025, 3, 8) + timedelta(days=rng.choice([0, 1, 1, 2, 5]))
    return rng.choice(
        [
            None,
            day,
            day + timedelta(hours=6),
            *[day + timedelta(seconds=rng.randrange(86400))] * 9,
        ]
    )


def _ids(rng: random.Random, count: int) -> list[int]:
    """Generate sorted, unique signed IDs with widely varying gaps. About a third are multiples of 128."""
    ids = {-(2**63), 2**63 - 1, 0}
    while len(ids) < count:
        ids.add(
            rng.randrange(-(2 ** (bits := rng.choice([9, 20, 50]))), 2**bits)
            * rng.choice([1, 1, 128])
        )
    return sorted(ids)


def _random_item(rng: random.Random) -> int:
    return rng.choice(
        [
            7,
            7,
            rng.choice([0, -1, 2**53, 2**53 + 1, -(2**63)]),
            rng.randrange(25),
            rng.getrandbits(60),
        ]
    )


def _generate_point_tables(rng: random.Random) -> dict[str, list[tuple]]:
    locations = _places(rng)
    ids = _ids(rng, len(locations))
    set_id_overrides = {(80.0, 80.0): 8, (1e9, -1e9): 9}
    points = [
        (
            point_id,
            set_id_overrides.get(location, rng.choice([1, 1, 1, 2, -3, None])),
            *location,
            _random_timestamp(rng),
        )
        for point_id, location in zip(ids, locations)
    ]
    incoming_locations = [
        *rng.sample(locations, 60),
        *_places(rng)[:60],
        (500.0, 500.0),
        *INVALID_COORDINATES,
    ]
    incoming = [
        (point_id, *location, _random_timestamp(rng))
        for point_id, location in zip(
            _ids(rng, len(incoming_locations)), incoming_locations
        )
    ]
    unseen_locations = (
        [(300 + step / 4, -0.0) for step in range(40)]
        + [(400.0, 400.0)] * 6
        + [(450.0, 450.0)] * 5
    )
    incoming += [
        (2**55 - i, *location, None) for i, location in enumerate(unseen_locations)
    ]
    changed_ids = [*rng.sample(ids, 80), 5, 6, 7]
    changes = [
        (
            change_id,
            rng.choice(changed_ids),
            rng.random() < 0.3,
            *rng.choice(incoming_locations),
            datetime(2025, 4, rng.randint(1, 3)),
        )
        for change_id in range(200)
    ]
    lines = [*EDGE_CASE_POINT_LINES, *(f"{x},{y}" for x, y in locations)]
    rng.shuffle(lines)
    file_names = [
        rng.choice(["a.csv", "a.csv", "A.csv", "a.csv ", "Fläche 1.csv"]) for _ in lines
    ]
    return {
        "points": points,
        "incoming_points": incoming + incoming[::7] + incoming[5:6] * 60,
        "point_changes": changes + changes[::9],
        "point_reviews": [
            (n, rng.choice([*ids, 5]), rng.choice([True, False, False, None]))
            for n in range(300)
        ],
        "sites": [
            (100 - i, *location)
            for i, location in enumerate(
                [
                    (2.5, 0.0),
                    (2.5, -2.5),
                    (20.0, 1.0),
                    (20.0, 1.0),
                    (0.0, 9e8),
                    *INVALID_COORDINATES,
                ]
            )
        ],
        "point_runs": [
            (run_id, *params)
            for run_id, params in enumerate(
                [
                    *(
                        (1.0, 5, 1, 1),
                        (1.0, 5, None, 0),
                        (1.0, 1, 1, 1),
                        (0.5, 2, 1, 1),
                        (1e-6, 3, 1, 1),
                    ),
                    *(
                        (1e9, 2**31 - 1, 1, 1),
                        (nan, 5, 1, 1),
                        (1e-7, 5, 1, 1),
                        (-0.0, 5, 1, 1),
                        (2.0, None, 1, 1),
                    ),
                    *(
                        (None, 3, 4, 1),
                        (None, 9, 4, 1),
                        (None, 3, 12, 3),
                        (None, 3, 6, 3),
                        (None, 3, 400, 2),
                    ),
                    *((None, 0, 5, 2), (None, 3, -1, 2), (None, 3, 5, None)),
                ]
            )
        ],
        "point_lines": list(
            zip(
                _ids(rng, len(lines) + 2),
                [*file_names, "good", "bad"],
                [*lines, "3,4", "?"],
            )
        ),
        "events": [
            (
                1,
                datetime(2023, 12, 31) + timedelta(hours=rng.randrange(90)),
                y and 5 * y,
            )
            for _, y in locations
        ]
        + [(2, None, 1.0)],
    }


def _generate_item_tables(rng: random.Random) -> dict[str, list[tuple]]:
    low_volume_arrivals = [(3, None), (4, 5), *((5, item) for item in range(20))]
    arrivals = [
        (rng.choice([1, 1, 1, -2]), rng.choice([None, *[_random_item(rng)] * 20]))
        for _ in range(5000)
    ]
    arrivals += low_volume_arrivals
    rng.shuffle(arrivals)
    texts = [(port, str(item)) for port, item in arrivals] + [
        (1, line) for line in EDGE_CASE_ITEM_LINES
    ]
    rng.shuffle(texts)
    lines = [
        (n, port, datetime(2025, 3, 9, 2, 30), text)
        for n, (port, text) in zip(_ids(rng, len(texts)), texts)
    ]
    return {
        "item_stream": [
            (seq, *arrival, _random_timestamp(rng))
            for seq, arrival in zip(_ids(rng, len(arrivals)), arrivals)
        ],
        "item_lines": lines + lines[::11] + lines[40:41] * 500,
        "watched_items": [
            (n, *rng.choice([*arrivals[:50], (1, 7), (1, 999), (9, 7), (9, None)]))
            for n in range(200)
        ],
        "item_runs": [
            (run_id, *params)
            for run_id, params in enumerate(
                [
                    *(
                        (1, None, 0.05, 0.02, 0.1),
                        (1, 100, 0.07, 0.03, 0.1),
                        (1, 1, 1.0, 0.5, 0.9),
                    ),
                    *(
                        (-2, 10**18, 0.1, 0.05, 0.1),
                        (5, 20, 1e-30, 1e-31, 0.1),
                        (3, None, 0.1, 0.05, 0.1),
                    ),
                    *(
                        (9, 50, 0.1, 0.05, 0.1),
                        (1, 0, 0.1, 0.05, 0.1),
                        (1, None, 0.1, 0.1, 0.1),
                    ),
                    *(
                        (1, None, nan, 0.05, 0.1),
                        (1, None, 0.1, None, 0.1),
                        (1, None, 0.1, 0.05, 1.0),
                    ),
                ]
            )
        ],
    }


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    gaussian_vectors = [
        [rng.gauss(0, stddev) for _ in range(dim)]
        for dim, stddev in [(3, 1.5), (24, 0.22)] * 90
    ]
    duplicates = (
        [[0.5] * 24] * 100
        + [[7.0, 7.0]] * 5
        + [[9.0, 9.0]] * 6
        + [[0.0, -0.0, 0.0], [-0.0, 0.0, 0.0]]
    )
    extreme_vectors = [[1e9, -1e9, step / 2] for step in range(9)] + [
        [0.0],
        [0.0] * 500,
    ]
    invalid_vectors = [
        None,
        [],
        [None],
        [7.0, None],
        [7.0, nan],
        [inf, 7.0],
        [0.0, 0.0, -1.1e9],
    ]
    vectors = gaussian_vectors + duplicates + extreme_vectors + invalid_vectors * 2
    rng.shuffle(vectors)
    return list(zip(_ids(rng, len(vectors)), vectors))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = (
        _generate_point_tables(rng)
        | _generate_item_tables(rng)
        | {"embeddings": _generate_embeddings(rng)}
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
