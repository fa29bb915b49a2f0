"""Jobs that process directories of raw text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.maintenance.resumable import ResumableDiscovery
from lexmine.operators.corpus import locate, locate_in_shards
from lexmine.operators.discovery import judge
from lexmine.operators.lexicon import merge_word_counts
from lexmine.session import materialize
from lexmine.settings import DEFAULT, Settings
from lexmine.sources.folders import Folder
from lexmine.sources.lexicon_files import write_lexicon
from lexmine.sources.tables import save
from lexmine.sources.text_files import LINE_ORDER, read_corpus, read_lines


def find_words_in_files(
    spark: SparkSession,
    input_path: str,
    settings: Settings = DEFAULT,
    sharded: bool = True,
) -> DataFrame:
    """Discover words in text files, per shard or as a single text, and return ``word`` and ``freq``."""
    lines = read_lines(spark, input_path)
    if sharded:
        lines_with_offsets = locate_in_shards(
            lines, "line", LINE_ORDER, settings.shard_bytes
        )
    else:
        lines_with_offsets = locate(lines, "line", LINE_ORDER)
    return merge_word_counts(judge(lines_with_offsets, settings)).drop("shards")


def discover_words_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: Settings = DEFAULT,
    sharded: bool = True,
    num_files: int | None = None,
) -> None:
    """Discover words in text files and write them to a new directory as ranked ``(count,word)`` lines."""
    Folder(spark, output_path).require_new()
    write_lexicon(
        find_words_in_files(spark, input_path, settings, sharded),
        output_path,
        num_files,
    )


def discover_words_files_resumably(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    state_path: str,
    settings: Settings = DEFAULT,
    num_files: int | None = None,
    shards_per_batch: int | None = None,
) -> None:
    """Like ``discover_words_files``, but checkpoint completed shards under ``state_path`` and skip them on reruns."""
    Folder(spark, output_path).require_new()
    discovery = ResumableDiscovery(
        read_lines(spark, input_path), "line", LINE_ORDER, state_path, settings
    )
    write_lexicon(discovery.finish(shards_per_batch), output_path, num_files)


def import_corpus(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Ingest text files into the ``lines`` table and return it. Raw bytes of malformed lines go to ``quarantine``."""
    Folder(spark, output_path).require_new()
    lines = materialize(read_corpus(spark, input_path))
    save(lines.filter(F.col("line").isNull()).drop("line"), f"{output_path}/quarantine")
    return save(lines.drop("raw"), f"{output_path}/lines")
