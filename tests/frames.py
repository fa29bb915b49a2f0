"""Helpers for building small test DataFrames."""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexmine.operators.corpus import locate
from lexmine.operators.matching import Matcher
from lexmine.operators.passages import build_passages


def create_df(spark, schema: str, rows):
    """Create a JVM-backed DataFrame via Arrow so that reading it does not start Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the local session so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def docs(spark, texts):
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def records(spark, texts):
    return create_df(spark, "doc_id long, clean string", enumerate(texts))


def make_document_passages(docs_df, margin: int = 8):
    """Build passages from ``text`` concatenated in ``doc_id`` order, preserving the other columns."""
    return build_passages(
        locate(docs_df, "text", ["doc_id"]),
        margin,
        docs_df.drop("shard_id", "text").columns,
    )


def dictionary(spark, *words):
    return create_df(spark, "word string", [(word,) for word in (*words, None, "")])


def lexicon(spark, counts: dict):
    return create_df(spark, "word string, freq long", counts.items())


def matcher(spark, counts: dict) -> Matcher:
    return Matcher(lexicon(spark, counts), max_len=8)
