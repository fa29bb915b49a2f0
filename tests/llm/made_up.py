"""Synthetic test documents, including edge cases that every operator must handle."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.frames import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key id size count position salt content verdict cut unique first node component digest draw cutoff "
    "copies target shard slot score ids block tokens n_words removed anomaly kept rates _span _all"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ka to mi ren sol va du ny"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts; null, duplicate and extreme IDs; and a duplicate row."""
    return [
        (-(2**63), generate_text(901, 50)),
        (-5, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "Ünï cödé 汉字 🙂\x00 \x1c it's"),
        (9004, generate_text(902, 40_000)),
        (9005, "x" * 70_000),
        (9006, generate_text(903, 60)),
        (9006, generate_text(904, 60)),
        (9007, generate_text(905, 60)),
        (9007, generate_text(905, 60)),
        (None, generate_text(906, 60)),
        (None, None),
        (2**63 - 1, generate_text(907, 50)),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit("theirs")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def texts(spark, rows):
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, plus columns with conflicting names."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
