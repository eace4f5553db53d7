"""Small input tables covering edge cases. All data, including the corrupt text, is synthetic."""

import json
import random
from itertools import count

from tests.support import START, probe, record, response, run, snapshot_rows, drop_keys

NAMES = [
    *(
        None,
        "",
        "  ",
        "Old Anvil",
        " OLD  anvil ",
        "\tOld Anvil\n",
        "_old",
        "Château",
        'Say "Hi" \\ Co.',
        "A & B Co.",
    ),
    *(
        "KÃ¶ln Ales",
        "Ã",
        "Ã\x28",
        "í\xa0\x80",
        "Ã©€",
        "x\x85y",
        "wide　gap",
        "́ lone mark",
        "🍺 Hall",
    ),
    *(
        "Brä",
        "Brö",
        "Brö",
        "Bra",
        "Br�",
        "� Hall",
        "пиво",
        "пива",
        "пи�о",
        "пив�",
        "��",
    ),
]
COUNTRIES = [
    None,
    "",
    " ",
    "United Marches",
    "united  marches ",
    "Ostrévia",
    "Ostrévia",
    "İlvaria",
    "a/b",
]
STATES = [
    None,
    "",
    "New Halvern",
    "K�rnten",
    "Nieder�sterreich",
    "New\xa0Halvern",
    "\t",
]
CITIES = [
    None,
    "Köln",
    "Köln",
    "Köln\t",
    "007",
    "x=y%41:'",
    "[a]{b}*?",
    "Klagenfurt-am-W�rthersee",
]
TYPES = [None, "", "micro", "Micro", "micro ", "brewpub"]
PHONES = [None, None, None, "n/a", "000-000", "(1) 23", "123", "0123", "77"]
COORDINATES = [
    *(
        (None, "1"),
        ("", "1"),
        ("0", "-0.0"),
        ("1,5", "2"),
        ("NaN", "1"),
        (" 1", "1"),
        ("1\n", "1"),
        ("1e1", "1"),
    ),
    *(
        (".5", "1"),
        ("5.", "1"),
        ("+1", "1"),
        ("٣", "1"),
        ("91", "1"),
        ("1", "-180.1"),
        ("9" * 50, "1"),
    ),
    *(("90.00000000000000000001", "1"), ("90", "0"), ("-90.0", "180")),
    *(("0", "0.3"), ("-0.05", "-0.10"), ("007.5", "0")),
    *(
        ("10", "179.999"),
        ("10", "-179.999"),
        ("0.29999999999999999999", "1"),
        ("-0.30000000000000000001", "1"),
    ),
    *(
        ("50.001", "7.001"),
        ("50.011", "7.011"),
        ("50.021", "7.001"),
        ("50.0010", "7.001"),
        ("50.05", "7.3"),
    ),
]
METADATA = [
    *(
        None,
        "",
        "<html>",
        "[1]",
        "null",
        '{"total":1,"page":1,"per_page":1} x',
        '{"total":1,"page":1,"per_page":1',
    ),
    *({"total": 1, "page": 1}, {"total": 1, "page": 1, "Per_Page": 1}),
    {"meta": {"total": 1, "page": 1, "per_page": 1}},
    *(
        {"total": total, "page": 1, "per_page": 2}
        for total in (
            None,
            "many",
            2.0,
            "2.5",
            True,
            [2],
            "2\n",
            "\t2",
            "",
            "٣",
            2**31,
            -(2**31),
            0,
            " +003 ",
            "-1",
        )
    ),
    *({"total": 3, "page": 1, "per_page": size} for size in (0, -1, "x")),
    {"total": 2**31 - 1, "page": -5, "per_page": 2**31 - 2},
]
BAD_BODIES = [
    *(None, "", "<html>", "{}", "null", '[{"id":"cut"},{"id"', '[{"id":"a"}] x'),
    *("[null]", "[{},1]", '["{}"]', "[[]]"),
]


def _random_listing(choice):
    latitude, longitude = choice(COORDINATES)
    common_location = {
        "country": "United Marches",
        "state": choice([None, "New Halvern"]),
        "city": choice(CITIES),
    }
    random_location = {
        "country": choice(COUNTRIES),
        "state": choice(STATES),
        "city": choice(CITIES),
    }
    return record(
        choice([None, "", "hot", "hot", "Hot", "🍺", "￮", *map(str, range(40))]),
        name=choice(NAMES),
        brewery_type=choice(TYPES),
        latitude=latitude,
        longitude=longitude,
        phone=choice([None] * 9 + [choice(PHONES)]),
        street=choice([None, None, " ", "1 Main St", "1  main st"]),
        **choice([common_location] * 5 + [random_location]),
    )


def _random_api_record(choice):
    listing = _random_listing(choice)
    schema_drift_variants = [
        drop_keys(listing, "phone", "id"),
        drop_keys(listing, "phone")
        | {"Phone": "1", "geo": {"phone": 1, "id": "inner"}},
        listing
        | {
            "id": 7,
            "latitude": -0.0007,
            "postal_code": True,
            "street": {"lines": [1, None, "é"]},
        },
        dict(reversed(listing.items())),
        {},
    ]
    return choice([listing] * 4 + [choice(schema_drift_variants)])


def _build_log_tables(choice):
    ids, pages, probes = count(1), [], []
    runs = [run(n, 100 + n, body=body) for n, body in enumerate(METADATA)]
    for n in range(50, 110):
        runs.append(
            run(
                n,
                n % 12,
                choice(range(6)),
                2,
                choice(range(3)),
                choice([200] * 9 + [399, 400, None]),
            )
        )
    for run_id in range(20, 112):
        for page in choice(
            [[1, 2, 3]] * 4 + [[-1, 0, 1, 2, 3, 4, 2**31 - 1], [2, 3], [1, 3], []]
        ):
            for _ in range(choice([1, 1, 1, 2, 3])):
                body = choice(
                    [[_random_api_record(choice) for _ in range(choice(range(4)))]] * 7
                    + [choice(BAD_BODIES)]
                )
                status = choice([200] * 20 + [399, 400, 503, None])
                extra_fields = {
                    "elapsed_ms": choice([None, 5, 70, 900]),
                    "error": None if status else "timed out",
                }
                pages += [
                    response(
                        next(ids),
                        run_id,
                        page,
                        body,
                        status,
                        choice(range(3000)),
                        **extra_fields,
                    )
                ] * choice([1, 1, 2])
        for _ in range(choice([0, 1, 1, 1, 2])):
            body = choice(
                [[record(), 1]] * 6
                + [[_random_api_record(choice)], [], choice(BAD_BODIES)]
            )
            probes.append(
                probe(
                    next(ids),
                    run_id % 12,
                    run_id,
                    choice([200] * 8 + [400, None]),
                    body=body,
                )
            )
    for _ in range(300):
        status = choice([200, 399, 400, None])
        time_offset = choice(range(-120, 3000, 30))
        routine_probe = probe(
            next(ids),
            choice([1, 1, 2, 3]),
            None,
            status,
            time_offset,
            elapsed_ms=choice([None, None, 8]),
        )
        probes += [routine_probe] * choice([1, 2])
    return {"load_runs": runs, "api_pages": pages, "api_probes": probes}


def _build_snapshots(choice):
    listings, listings_by_day = [_random_listing(choice) for _ in range(40)], {}
    for day in (1, 2, 5, 6):
        listings = [
            choice(
                [previous] * 8
                + [previous | {"name": choice(NAMES)}, _random_listing(choice)]
            )
            for previous in listings
        ]
        listings_by_day[day] = [listing for listing in listings if choice(range(8))]
    return snapshot_rows(listings_by_day)


def _build_repair_rules():
    rules = [
        (5, "name", "after", "_co.", "_$1\\company"),
        (1, "name", "after", "_&_", "_and_"),
        (9, "name", "before", "Anvil", "An vil"),
        (6, "name", "after", "company", ""),
        (7, "name", "after", "Old", "never"),
        (2, "city", "before", "Köln", " "),
        (3, "city", "after", "", "nothing"),
        (4, "phone", "after", "1", "2"),
        (8, "state", "during", "new", "old"),
    ]
    return [
        dict(
            zip(("rule_id", "column_name", "stage", "find_text", "replace_text"), rule)
        )
        for rule in rules
    ]


def build_edge_case_tables():
    choice = random.Random(7).choice
    records = [_random_listing(choice) for _ in range(250)]
    lines = [
        json.dumps(_random_api_record(choice), ensure_ascii=choice([True, False]))
        for _ in range(60)
    ]
    lines += [
        "",
        "   ",
        "\t",
        " {} ",
        "{}{}",
        '[{"id":"a"}]',
        "null",
        "7",
        "{'id':'a'}",
        '{"id":"a",',
        '{"id":"a"} x',
    ]
    return {
        "brewery_records": records + records[:20] + records[:1] * 120,
        "brewery_snapshots": _build_snapshots(choice),
        "bronze_lines": [
            dict(line_id=i, file_name="f", landed_at=START, line=line)
            for i, line in enumerate(lines * 2)
        ],
        "repair_rules": _build_repair_rules(),
        **_build_log_tables(choice),
    }
