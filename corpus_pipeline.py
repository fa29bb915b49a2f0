"""Pipeline that converts raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the ``documents`` columns. Rows with null or duplicate ids are treated as
regular documents, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.llm.bpe import ByteBpe
from lexmine.llm.jaccard import drop_near_duplicates
from lexmine.llm.language import identify_languages, train_language_model
from lexmine.llm.mixing import plan_mix, replicate_rows
from lexmine.llm.queries import (
    BYTE_VOCABULARY,
    MIX,
    table,
    get_vocabulary_path,
    with_token_count,
)
from lexmine.llm.substrings import remove_duplicate_substrings
from lexmine.session import build_session, scratch_scope
from lexmine.sources.tables import resolve_output_dir, save

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Null texts and texts with no letters are dropped. If no document is labelled, all others are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.select(COLUMNS).filter(F.col("text").rlike(r"\p{L}"))
    return (
        identify_languages(docs.select(COLUMNS), model)
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select(COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Texts with no words are always kept."""
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of at least 35 words, and drop documents left empty as a result."""
    deduped_df = remove_duplicate_substrings(docs.select(COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Texts with no words are dropped."""
    return replicate_rows(plan_mix(docs.select(COLUMNS), **MIX)).select(COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, including repeats, into ``doc_id``, ``ids``, ``n_tokens`` and ``decoded_sha256``.

    The digest is computed on the decoded text, so the ids can be verified against the source text.
    """
    decoded_df = with_token_count(
        ByteBpe(spark, get_vocabulary_path(BYTE_VOCABULARY)).round_trip(docs)
    )
    return decoded_df.select(
        "doc_id", "ids", "n_tokens", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes to a subdirectory of ``out_dir``, which must not exist yet, or of the shared
    checkpoint directory by default. A stage's temporary data is deleted when it finishes.
    """
    docs = table(spark, sf_dir, "documents")
    output_root = resolve_output_dir(spark, out_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = save(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a table of documents."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a folder that does not exist yet, for one table per stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output)


if __name__ == "__main__":
    main()
