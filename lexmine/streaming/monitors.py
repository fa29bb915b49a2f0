"""Streaming jobs that monitor the advert feed using dictionary matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.functions.text import clean
from lexmine.operators.lexicon import get_valid_words
from lexmine.operators.matching import Matcher
from lexmine.operators.partitioning import repartition_by_keys
from lexmine.operators.segmentation import extract_unknown_fragments
from lexmine.settings import DEFAULT, Settings
from lexmine.sources.store import State, Table
from lexmine.streaming.job import StreamJob


def _sum_windows(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "word").agg(
        F.sum("freq").alias("freq"), F.sum("records").alias("records")
    )


def _sum_fragments(fragments: DataFrame) -> DataFrame:
    return fragments.groupBy("fragment").agg(
        F.sum("freq").alias("freq"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def _prepare_dated_records(adverts: DataFrame, time_col: str) -> DataFrame:
    return repartition_by_keys(adverts, "line_id").select(
        "line_id", F.to_date(time_col).alias("day"), clean("body").alias("clean")
    )


class DictionaryMonitor(StreamJob):
    """Base class for jobs that build a dictionary matcher once and reuse it for every micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dictionary: DataFrame,
        settings: Settings = DEFAULT,
    ) -> None:
        super().__init__(spark, path, settings)
        self.matcher = Matcher(
            get_valid_words(dictionary, settings.max_len), settings.max_len
        )


class WordWindows(DictionaryMonitor):
    """Counts dictionary words by posting time in sliding windows of ``WINDOW_DAYS`` days that start every midnight.

    Lateness is based on a row's ``posted_at`` and ``received_at`` rather than a watermark, so results don't
    depend on batch boundaries. Late rows and rows with a null timestamp go to the ``set_aside`` table.
    """

    WINDOW_DAYS = 7
    MAX_DELAY = timedelta(hours=48)
    TABLES = {
        "windows": Table(
            "window_start date, word string, freq long, records long", _sum_windows
        ),
        "set_aside": Table(
            "line_id long, posted_at timestamp_ntz, received_at timestamp_ntz, body string"
        ),
    }

    def apply(self, batch: DataFrame, state: State) -> None:
        is_on_time = (
            F.col("received_at") <= F.col("posted_at") + self.MAX_DELAY
        ).eqNullSafe(True)
        state.add("set_aside", batch.filter(~is_on_time))
        occurrences = self.matcher.occurrences_in(
            _prepare_dated_records(batch.filter(is_on_time), "posted_at")
        )
        daily_counts = occurrences.groupBy("day", "word").agg(
            F.count("*").alias("freq"), F.count_distinct("line_id").alias("records")
        )
        window_starts = F.sequence(
            F.date_sub("day", self.WINDOW_DAYS - 1), F.col("day")
        )
        state.add(
            "windows",
            _sum_windows(
                daily_counts.withColumn("window_start", F.explode(window_starts))
            ),
        )

    def frequent_words(self) -> DataFrame:
        """Return ``freq`` and ``records`` per ``window_start`` and ``word`` where ``freq`` is at least ``min_count``."""
        return self.store.read("windows").filter(
            F.col("freq") >= self.settings.min_count
        )


class UnknownFragments(DictionaryMonitor):
    """Counts out-of-vocabulary fragments: word-length spans not covered by any dictionary word."""

    TABLES = {
        "fragments": Table(
            "fragment string, freq long, first_day date, last_day date", _sum_fragments
        )
    }

    def apply(self, batch: DataFrame, state: State) -> None:
        fragments = extract_unknown_fragments(
            _prepare_dated_records(batch, "received_at"), "line_id", self.matcher
        )
        occurrences = fragments.selectExpr(
            "fragment", "1 AS freq", "day AS first_day", "day AS last_day"
        )
        state.add("fragments", _sum_fragments(occurrences))

    def recurring(self, min_count: int = 4) -> DataFrame:
        """Return each ``fragment`` seen at least ``min_count`` times, with ``freq``, ``first_day`` and ``last_day``."""
        return self.store.read("fragments").filter(F.col("freq") >= min_count)
