"""Small test tables. All text is synthetic, including the malformed lines."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lexmine.sources.tables import SCHEMAS

MONDAY = datetime(2024, 3, 4)
PARTICLES = "的了和在是"
RARE_PARTICLES = "之乎"

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def vocabulary() -> list[str]:
    """Return test words, including nested, overlapping, mixed-script and overlong words and words with particles."""
    rng = random.Random(1)
    words = [
        "".join(
            chr(0x5000 + rng.randrange(400)) for _ in range(rng.choice((2, 2, 3, 4)))
        )
        for _ in range(110)
    ]
    derived_words = [
        words[0] + words[1],
        words[2][-1] + words[3],
        words[4] + "之",
        "乎" + words[12] + "之",
        "之乎",
        "".join(words[5:10]),
    ]
    return [*words, *derived_words, "J6", "j6", "Ｊ６", "解放J6", "8.25-16", "KX9"]


def generate_sentence(rng: random.Random, length: int) -> list[str]:
    return rng.choices([*vocabulary(), *PARTICLES * 2, *"，，。 "], k=length)


def texts(count: int, seed: int = 0) -> list[str | None]:
    """Generate regular texts mixed with null, empty, duplicate, very short and very long ones."""
    rng = random.Random(seed)
    regular_texts = [
        "".join(generate_sentence(rng, rng.randrange(5, 25))) for _ in range(count)
    ]
    edge_cases = [
        None,
        "",
        "！？",
        "急",
        "急" * 1500,
        "".join(generate_sentence(rng, 1200)),
        "café 😀\U00020000\0\\n1.2.3",
    ]
    all_texts = [*regular_texts, *edge_cases, *[regular_texts[0]] * 15]
    rng.shuffle(all_texts)
    return [*all_texts, *vocabulary()[0], *vocabulary()[1]]


def adverts() -> list[tuple]:
    rng = random.Random(2)
    bodies = texts(450)
    # Pad one body with enough raw bytes to require a second shard.
    bodies[len(bodies) // 2] = "急售" + "　" * 1_500_000
    rows = []
    for i, body in enumerate(bodies):
        posted_at = MONDAY + timedelta(hours=i)
        received_at = posted_at + timedelta(
            hours=rng.choice((0, 0, 0, 0, 1, 48, 49, -2))
        )
        category = rng.choice(("crane", "crane", "crane", "van", "van ", "", None))
        seller_id = rng.choice((7, 7, 7, None, rng.randrange(30)))
        posted_at = None if i % 41 == 0 else posted_at
        rows.append(
            (
                i**3 - 1000,
                rng.randrange(-20, 400),
                seller_id,
                category,
                posted_at,
                received_at,
                body,
            )
        )
    rng.shuffle(rows)
    return rows


def lexicon_lines() -> list[tuple]:
    rng = random.Random(3)
    words = [
        *vocabulary(),
        "007",
        "0070",
        "abcd",
        "abxd",
        "Abcd",
        "abd",
        "abcde",
        "bc",
        "cdef",
        "ef",
    ]
    malformed_lines = [
        None,
        "",
        "(5,ab",
        "(5,ab)\n",
        " (5,ab)",
        "(0,ab)",
        "(05,ab)",
        "(-5,ab)",
        "(2147483648,ab)",
        "(ab,5)",
        "(5,)",
    ]
    rows = [(9, 2, 1, "no valid line in this run")]
    for run_id in (3, 4, 8, 12):
        counts = sorted(rng.choices((2147483647, 500, 40, 30, 20), k=100), reverse=True)
        lines = [
            f"({count},{word})" for count, word in zip(counts, rng.sample(words, 100))
        ]
        lines = [*lines, *malformed_lines, lines[50]] if run_id == 4 else lines
        rows += [
            (run_id, i // 40 * (1 + (run_id == 8)), i % 40 + 1, line)
            for i, line in enumerate(lines)
        ]
    return [*rows, *rows[::17]]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(4)
    words = vocabulary()
    operations = ("upsert", "upsert", "delete", "UPSERT", "merge", None)
    changes = [
        (
            i,
            rng.randrange(380, 420) - 60 * (i % 2),
            rng.choice(operations),
            MONDAY + timedelta(rng.randrange(3)),
            body,
        )
        for i, body in enumerate(texts(80, seed=5))
    ]
    stop_words = [*PARTICLES, *RARE_PARTICLES]
    book_text = "".join(generate_sentence(rng, 4000))
    known_words = [
        *words[::2],
        *words[:9],
        *stop_words,
        None,
        "",
        " " + words[11],
        "闻所未闻",
        "急急",
        "急售",
        words[20][:2],
    ]
    reviewed_words = [*words, *(word[:-1] for word in words), None, ""]
    reviews = [
        (
            i,
            rng.choice(reviewed_words),
            rng.choice((True, True, False, None)),
            MONDAY + timedelta(rng.randrange(2)),
        )
        for i in range(500)
    ]
    segmented_sentences = [
        None,
        [],
        [None, "", "，"],
        *(generate_sentence(rng, 12) for _ in range(60)),
    ]
    space_delimited_texts = [
        " ".join(generate_sentence(rng, 30)) + "\tend\r\nof\x0btext" for _ in range(150)
    ]
    return {
        "adverts": adverts(),
        "advert_changes": [*changes, *changes[::9]],
        "book_lines": [
            *(
                (1, start * 2, book_text[start : start + 33])
                for start in range(0, len(book_text), 33)
            ),
            *((-2, i, body) for i, body in enumerate(texts(30, seed=6))),
            (3, 1, None),
        ],
        "lexicon_lines": lexicon_lines(),
        "marked_sentences": [
            (i, ("book", None)[i % 2] if i else "none", tokens)
            for i, tokens in enumerate(segmented_sentences)
        ],
        "known_words": [
            (
                i,
                word,
                "stop" if word in stop_words else rng.choice(("maker", "place", None)),
                weight,
            )
            for i, word in enumerate(known_words)
            for weight in [rng.choice((None, -1, 0, 5, 70, 900))]
        ],
        "word_reviews": [*reviews, *reviews[::7]],
        "documents": [
            (0, None, "xx"),
            *(
                (i, text, "en" if i % 3 else None)
                for i, text in enumerate(space_delimited_texts, 1)
            ),
        ],
    }


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table, ddl in SCHEMAS.items():
        schema = pa.schema(
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, ddl.split(","))
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def read_columns(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
