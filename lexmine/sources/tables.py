"""Input table schemas, readers and output helpers for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from lexmine.session import new_scratch_path
from lexmine.sources.folders import Folder

SCHEMAS = {
    "adverts": (
        "line_id long, ad_id long, seller_id long, category string, "
        "posted_at timestamp_ntz, received_at timestamp_ntz, body string"
    ),
    "advert_changes": "change_id long, ad_id long, change_kind string, changed_at timestamp_ntz, body string",
    "corpus_files": "file_id long, file_name string, received_at timestamp_ntz, content binary",
    "book_lines": "book_id long, line_no long, body string",
    "lexicon_lines": "run_id long, file_no int, line_no long, line string",
    "marked_sentences": "sentence_id long, genre string, pieces array<string>",
    "known_words": "entry_id long, word string, word_class string, weight long",
    "word_reviews": "review_id long, candidate string, is_word boolean, reviewed_at timestamp_ntz",
    "documents": "doc_id long, text string, lang string",
}


def load(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, optionally selecting only the given columns."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return df.select(*columns) if columns else df


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's directory of Parquet files as a streaming DataFrame."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(path))


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, which must not exist yet, or default to a new path in the shared directory."""
    if out_dir is None:
        return new_scratch_path(spark, "output")
    Folder(spark, out_dir).require_new()
    return out_dir


def save(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
