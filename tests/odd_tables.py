"""Small input tables that cover edge cases.

All names and texts are synthetic test data, including the deliberately corrupted ones.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from cellartext.sources.schemas import INPUT_SCHEMAS
from tests.brute_force import damage

RED_WORDS = (
    "cherries plum oak tannins pepper leather smoke cedar currants crème".split()
)
WHITE_WORDS = (
    "lemons pear flint acidity peach honey limes chalk blossom jalapeño".split()
)
OTHER_WORDS = "the wine is aromas of it's it’s 2019 13.5% full-bodied Merlot ridge na ٣rd 山".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t",
    "NA",
    "Oak",
    "the of is",
    'A "PLUM",\nor\\ two\t',
    damage(damage("crème")),
]
COMMON_VARIETIES = ["Merlot", "Syrah", "Cabernet Sauvignon", "Velmar", "White Blend"]
RARE_VARIETIES = (
    "pinot noir| Merlot|Apple|Port|Portuguese|Müller-Thurgau|Rosavel|Dulza|St. Orvane|Sta Orvane|"
    "Velmar-Syrah|Twofold|Tonalo|Velmar Nano|Red Champagne|Grünzel"
).split("|")
MALFORMED_VARIETIES = [damage("Grünzel"), damage("Žolta"), "", None]
VARIETIES = (
    ["Pinot Noir"] * 14 + COMMON_VARIETIES * 2 + RARE_VARIETIES + MALFORMED_VARIETIES
)
WHITE_VARIETIES = {
    "Velmar",
    "Velmar Nano",
    "White Blend",
    "Müller-Thurgau",
    damage("Grünzel"),
}
RED_GRAPES = [
    "Pinot Noir",
    "Merlot",
    "Merlot",
    " Syrah\t",
    "Cabernet Sauvignon",
    "St. Orvane",
]
PLACES = [
    "North Ridge",
    "Côte Basse",
    damage("Côte Basse"),
    "north ridge ",
    "",
    None,
    None,
]
TITLES = [
    "Cedar Hill 2012",
    "Lot 12345",
    "Bin |999 2015",
    "NV Honey",
    damage("Château 1999"),
    None,
]
TASTERS = [
    "Ysa D?Quorr",
    "D?Quorr",
    "ysa d'quorr",
    "Bo Zhölm",
    damage("Bo Zhölm"),
    "",
    None,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder, **tables):
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in INPUT_SCHEMAS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        rows = [
            row if isinstance(row, dict) else dict(zip(columns, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables():
    """Return rows keyed by table name. The reviews are skewed: a third share one variety."""
    rng = random.Random(7)
    review_ids = rng.sample(range(400), 299) + [2**40]
    reviews = [_make_review(rng, review_id) for review_id in review_ids]
    reviews += [reviews[3] | {"review_id": 500 + i} for i in range(12)]
    feed = [
        {
            "delivery_id": delivery_id,
            "issued_at": datetime(2024, 1, 1, tzinfo=UTC) + timedelta(rng.randrange(3)),
        }
        | _make_review(rng, rng.choice([*review_ids[:15], 900, 901, 902]))
        for delivery_id in range(60)
    ]
    feed.append(
        feed[0]
        | {
            "delivery_id": 60,
            "review_id": 903,
            "variety": "Novel",
            "province": "Plum Bay",
        }
    )
    return {
        "wine_reviews": reviews,
        "review_feed": feed + feed[:20],
        "red_types": [
            (name, "red") for name in (*RED_GRAPES, "Twofold", "Agni\xa0[fr]", None, "")
        ],
        "white_types": [
            (name, "white")
            for name in ("Velmar", "Twofold", damage("Grünzel"), "Mü", "Žolta")
        ],
        "misc_types": [
            ("Tonalo", "NA"),
            ("Portuguese", "Red"),
            ("Velmar", None),
            ("NA", "red"),
            (None, None),
        ],
        "lookup_files": [
            ("lists/more.csv", "\ufefftype,variety\r\nwhite,Tonalo\r\nred,Nano")
        ],
        "manual_fixes": [
            (4, "type", "Rosavel", "rosé"),
            (1, "type", "Rosavel", "white"),
            (2, "type", "Dulza", "fortified red"),
            (3, "type", "Apple", "cider"),
            (5, "taster", "D?Quorr", "Ysa D'Quorr"),
            (7, "taster", "lm", "B. Zhölm"),
            (6, "taster", "Bo Zh", "Bo Zhölm"),
            (8, "variety", damage("Žolta"), "Zolta"),
            (9, "variety", "Nowhere", "Somewhere"),
        ],
        "stop_words": [
            ("the", "b"),
            ("the", "a"),
            ("the", "a"),
            ("is", "a"),
            ("of", "b"),
            ("it's", "a"),
            ("wine", "b"),
        ],
        "lemmas": [
            ("cherries", "cherry"),
            ("lemons", "limes"),
            ("limes", "lime"),
            ("tannins", "the"),
            ("chalk", "2"),
        ],
    }


def _make_review(rng, review_id):
    variety = rng.choice(VARIETIES)
    type_words = WHITE_WORDS if variety in WHITE_VARIETIES else RED_WORDS
    text = " ".join(rng.choices(type_words * 2 + OTHER_WORDS, k=rng.randrange(3, 25)))
    text += " dark fruit, fruit salad" * 12 * (review_id % 3 == 0)
    return {
        "review_id": review_id,
        "country": rng.choice(["Orlandia", None]),
        "description": rng.choice(
            [text] * 5
            + [damage(text), damage(text) + " é", rng.choice(EDGE_CASE_TEXTS)]
        ),
        "designation": rng.choice(["Cuvée", damage("Cuvée"), None]),
        "points": rng.choice([80, 100, None]),
        "price": rng.choice([9.99, 1e7, None]),
        "province": rng.choice(PLACES),
        "region_1": rng.choice(PLACES),
        "region_2": None,
        "taster_name": rng.choice(TASTERS),
        "title": rng.choice(TITLES),
        "variety": variety,
        "winery": rng.choice(["Hill", "Dale", "Château", damage("Château"), "", None]),
    }
