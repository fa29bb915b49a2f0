"""Predefined jobs that run each operator on a directory of Parquet tables and report on its output.

Each job takes ``(spark, data_dir)``. Jobs that tokenize load their vocabulary from ``tokenizer_dir``,
falling back to the ``TOKENIZER_DIR`` environment variable. Jobs that write take a new ``out_dir``,
defaulting to a new directory under the shared checkpoint directory.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.functions.text import null_to_empty
from lexmine.llm.bpe import ID_TYPE, ByteBpe
from lexmine.llm.jaccard import find_near_duplicates
from lexmine.llm.language import identify_languages, train_language_model
from lexmine.llm.mixing import plan_mix
from lexmine.llm.quality import score_quality
from lexmine.llm.search import quantise, top_inner_products
from lexmine.llm.sharding import Topology, write_shards
from lexmine.llm.substrings import remove_duplicate_substrings
from lexmine.llm.token_files import read_token_files, write_token_files
from lexmine.llm.words import WHITESPACE_PATTERN
from lexmine.operators.partitioning import ensure_min_parallelism
from lexmine.sources.tables import resolve_output_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_ID = 1

# Source weights cycle through 3, 1 and 2, the mix is 1.5x the corpus size, and each document appears at most twice.
MIX = {"weights": (3, 1, 2), "share": 1.5, "max_repeats": 2}
SHARDS = Topology.regular(regions=2, racks=2, shards=4)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def with_token_count(encoded: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in ``ids``."""
    return encoded.withColumn(
        "n_tokens", F.expr(f"octet_length(ids) DIV {ID_TYPE.itemsize}")
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, and read back each document's offset, token count and checksum."""
    path = resolve_output_dir(spark, out_dir)
    docs = table(spark, data_dir, "documents")
    write_token_files(
        docs,
        path,
        get_vocabulary_path(WORD_VOCABULARY, tokenizer_dir),
        END_ID,
        by_word=True,
    )
    stored = with_token_count(read_token_files(spark, path))
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix, with its source's size and target."""
    planned = plan_mix(table(spark, data_dir, "documents"), **MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = quantise(table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(
        vectors, vectors.filter("id % 50 = 0"), k=5
    ).withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35+ words and return each document's removed word count and remaining text hash."""
    deduped = remove_duplicate_substrings(_load_documents(spark, data_dir))
    normalised_text = F.trim(
        F.regexp_replace(null_to_empty("text"), WHITESPACE_PATTERN, " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def shard_placement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to 16 shards, and read back each one's placement and its shard if a 17th were added."""
    stored = write_shards(
        table(spark, data_dir, "documents"), resolve_output_dir(spark, out_dir), SHARDS
    )
    text_bytes = null_to_empty("text").cast("binary")
    last_shard = SHARDS.shards[-1]
    return stored.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        SHARDS.grown(last_shard.region, last_shard.rack)
        .shard_of("doc_id")
        .alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return find_near_duplicates(_load_documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded bytes."""
    codec = ByteBpe(spark, get_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    decoded = with_token_count(codec.round_trip(_load_documents(spark, data_dir)))
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return decoded.select("doc_id", "n_tokens", *digests)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and calibrated isolation forest."""
    scored = score_quality(
        _load_documents(spark, data_dir), table(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's dominant language, holding out a quarter of the documents from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _load_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ensure_min_parallelism(
        table(spark, data_dir, "documents").select("doc_id", "text", *columns), "doc_id"
    )
