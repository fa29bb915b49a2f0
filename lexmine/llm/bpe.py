"""Byte-level BPE encoding and decoding by tree reduction.

Because token lists join associatively (see ``bpe_monoid``), a text may be split anywhere. The lower
levels of the tree run inside a task. A text too long for one task is split into blocks that are
distributed across the cluster, and Spark merges adjacent blocks level by level. Other texts are never
shuffled. Token ids are packed as little-endian unsigned 32-bit integers, the format trainers read.
"""

from array import array
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmine.llm.arrays import Batches, map_batches, pieces
from lexmine.llm.bpe_monoid import TokenMonoid, token_monoid
from lexmine.llm.rows import sanitize_utf8
from lexmine.operators.partitioning import repartition_by_keys
from lexmine.session import materialize

ID_TYPE = np.dtype("<u4")

_BLOCKS_PER_JOIN = 16
_BLOCK_SCHEMA = "id long, key long, block long"
_ENCODED_SCHEMA = "id long, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


class ByteBpe:
    """A codec that produces the same token ids as ``tiktoken``, without special tokens.

    Args:
        ranks_path: Path to a local ``.tiktoken`` file on the driver.
        leaf_size: The number of characters or ids at which recursive splitting stops.
        block_size: The maximum number of characters of one text to encode as a single block.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str,
        leaf_size: int = 512,
        block_size: int = 1 << 20,
    ) -> None:
        if min(leaf_size, block_size) < 1:
            raise ValueError("leaf_size and block_size must be at least 1")
        self._rank_file = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())
        self._leaf_size = leaf_size
        self._block_size = block_size

    def encode(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id and the token ``ids`` of its text, without truncation.

        Null and empty texts produce no tokens. Rows with a null or duplicate id, including duplicate rows,
        are encoded independently. Other columns are ignored, and empty input gives empty output.
        """
        short_texts, long_texts = self._by_length(docs, id_col, text_col)
        encoded = map_batches(short_texts, self._encode_texts, _ENCODED_SCHEMA)
        return encoded.unionByName(
            self._encode_in_blocks(long_texts)
        ).withColumnRenamed("id", id_col)

    def decode(self, encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """Return each row's id, token ``ids`` and ``decoded`` bytes. Null or unknown ids decode to empty bytes."""
        rows = encoded.select(F.col(id_col).cast("long").alias("id"), "ids")
        return map_batches(rows, self._decode_ids, _DECODED_SCHEMA).withColumnRenamed(
            "id", id_col
        )

    def round_trip(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Encode and then decode, using one Python worker per task where separate calls would use two."""
        short_texts, long_texts = self._by_length(docs, id_col, text_col)
        decoded = map_batches(
            short_texts,
            lambda batches: self._decode_ids(self._encode_texts(batches)),
            _DECODED_SCHEMA,
        )
        return decoded.unionByName(
            self.decode(self._encode_in_blocks(long_texts), "id")
        ).withColumnRenamed("id", id_col)

    def _by_length(
        self, docs: DataFrame, id_col: str, text_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``id`` and ``text`` rows into those that fit one block and longer ones, which get a unique ``key``."""
        texts = docs.select(
            F.col(id_col).cast("long").alias("id"),
            sanitize_utf8(text_col).alias("text"),
        )
        is_long = F.octet_length("text") > self._block_size
        long_texts = texts.filter(is_long).withColumn(
            "key", F.monotonically_increasing_id()
        )
        return texts.filter(~is_long), materialize(long_texts)

    def _encode_in_blocks(self, texts: DataFrame) -> DataFrame:
        if not (max_length := texts.agg(F.max(F.length("text"))).first()[0]):
            return texts.sparkSession.createDataFrame([], _ENCODED_SCHEMA).limit(0)

        def merge_blocks(siblings: pa.Table) -> pa.Table:
            token_lists = (
                np.frombuffer(ids.as_py(), ID_TYPE).tolist()
                for ids in siblings.sort_by("child")["ids"]
            )
            ids = pa.array(
                [_pack_ids(reduce(self._monoid().join, token_lists))], pa.binary()
            )
            return siblings.select(["id", "key", "block"])[:1].append_column("ids", ids)

        blocks = repartition_by_keys(
            map_batches(texts, self._cut, f"{_BLOCK_SCHEMA}, text string"),
            "key",
            "block",
        )
        nodes = map_batches(blocks, self._encode_texts, f"{_BLOCK_SCHEMA}, ids binary")
        chars_per_node = self._block_size
        while chars_per_node < max_length:
            children = nodes.selectExpr(
                "id",
                "key",
                f"block DIV {_BLOCKS_PER_JOIN} AS block",
                "block AS child",
                "ids",
            )
            nodes = children.groupBy("key", "block").applyInArrow(
                merge_blocks, f"{_BLOCK_SCHEMA}, ids binary"
            )
            chars_per_node *= _BLOCKS_PER_JOIN
        return nodes.select("id", "ids")

    def _cut(self, batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                text = batch["text"][row].as_py()
                blocks = [
                    text[start : start + self._block_size]
                    for start in range(0, len(text), self._block_size)
                ]
                doc_keys = batch.select(["id", "key"]).take([row] * len(blocks))
                yield doc_keys.append_column(
                    "block", np.arange(len(blocks))
                ).append_column("text", blocks)

    def _encode_texts(self, batches: Batches) -> Batches:
        monoid = self._monoid()
        for batch in pieces(batches):
            ids = [_pack_ids(monoid.encode(text)) for text in batch["text"].to_pylist()]
            yield batch.drop_columns("text").append_column(
                "ids", pa.array(ids, pa.binary())
            )

    def _decode_ids(self, batches: Batches) -> Batches:
        monoid = self._monoid()
        for batch in pieces(batches, "ids"):
            decoded = [
                monoid.decode(np.frombuffer(ids or b"", ID_TYPE))
                for ids in batch["ids"].to_pylist()
            ]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    def _monoid(self) -> TokenMonoid:
        return token_monoid(self._rank_file.value, self._leaf_size)


def _pack_ids(ids: list[int]) -> bytes:
    return np.asarray(array("I", ids), ID_TYPE).tobytes()
