"""Read and write lexicons as directories of text files with one ``(count,word)`` line per word, in rank order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.functions.text import WORD_CHARACTERS
from lexmine.operators.lexicon import frequency_order
from lexmine.operators.ordering import with_row_number
from lexmine.sources.folders import Folder
from lexmine.sources.text_files import ORDER_IN_FILE, read_lines

# Output format, validation regex and maximum count for a lexicon line.
LINE_FORMAT = "(%d,%s)"
LINE_PATTERN = rf"\A\(([1-9][0-9]{{0,9}}),([{WORD_CHARACTERS}]+)\)\z"
MAX_LINE_COUNT = 2_147_483_647


def write_lexicon(
    words: DataFrame,
    path: str,
    num_files: int | None = None,
    folder_by: Sequence[str] = (),
) -> None:
    """Write ``word`` and ``freq`` to a new directory, sorted by rank within and across part files.

    Args:
        num_files: Maximum number of files per directory; by default it depends on the data size.
        folder_by: Integer partition columns; each partition directory holds one lexicon.
    """
    Folder(words.sparkSession, path).require_new()
    sort_cols = [*folder_by, *frequency_order()]
    partitioned_df = (
        words.repartitionByRange(num_files, *sort_cols)
        if num_files
        else words.repartitionByRange(*sort_cols)
    )
    lines = partitioned_df.sortWithinPartitions(*sort_cols).select(
        *folder_by, F.format_string(LINE_FORMAT, "freq", "word")
    )
    lines.write.partitionBy(*folder_by).text(str(path))


def read_lexicon_lines(
    spark: SparkSession, path: str, folder_by: Sequence[str] = ()
) -> DataFrame:
    """Read the output of ``write_lexicon``, returning each ``line`` with its ``position`` in its lexicon."""
    path_patterns = {name: rf".*/{name}=(-?[0-9]+)/" for name in folder_by} | {
        "part": r".*/part-([0-9]+)"
    }
    lines = read_lines(spark, path).withColumns(
        {
            name: F.regexp_extract("file", pattern, 1).try_cast("long")
            for name, pattern in path_patterns.items()
        }
    )
    return with_row_number(lines, ["part", "file", *ORDER_IN_FILE], folder_by).select(
        *folder_by, "position", "line"
    )


def parse_lexicon_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``word`` and ``freq`` columns; both are null for malformed lines."""
    count = F.regexp_extract("line", LINE_PATTERN, 1).try_cast("long")
    freq_df = lines.withColumn("freq", F.when(count <= MAX_LINE_COUNT, count))
    return freq_df.withColumn(
        "word",
        F.when(F.col("freq").isNotNull(), F.regexp_extract("line", LINE_PATTERN, 2)),
    )
