"""Token ids stored as Arrow files of fixed-length sequences, for memory-mapped, zero-copy access in training.

A file is an Arrow IPC stream with the footer of the IPC file format. Each row is one sequence:

* ``input_ids``: a fixed-size list of the narrowest unsigned type that fits the vocabulary;
* ``attention_mask``: a fixed-size list of booleans, false only for the padding in a file's last sequence;
* ``document_ends``: a fixed-size list of booleans, true at the last token of each document;
* ``doc_ids``: the ids of the documents that end in the sequence.

Documents can span sequences, but never files. The Parquet table ``manifest`` lists the files in
order. Each task attempt writes to unique file names and only files in the manifest are read, so a
failed or retried task cannot corrupt the output.
"""

import functools
import itertools
import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexmine.llm.arrays import (
    Batches,
    as_bytes,
    from_bytes,
    map_batches,
    sizes_to_offsets,
    pieces,
)
from lexmine.llm.rows import sanitize_utf8
from lexmine.operators.ordering import running_totals
from lexmine.operators.partitioning import repartition_by_keys
from lexmine.session import materialize
from lexmine.sources.folders import Folder

SEQUENCES_PER_BATCH = 256

_CHUNK_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1 << 20
_MAX_OPEN_FILES = 128
_MANIFEST_SCHEMA = (
    "file string, start long, tokens long, first_sequence long, sequences long"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    tokens_per_file: int = 1 << 26,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text without truncation, append ``end_id``, and write to a new folder in document id order.

    Null and empty texts produce only ``end_id``. Null ids sort last, rows with the same id are
    ordered by text hash, and duplicate rows are all written. Other columns are ignored, and empty
    input produces an empty manifest. Returns the result of ``read_manifest``.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file on the driver.
        tokens_per_file: Roll over to a new file once the current one has at least this many tokens.
        by_word: Encode each distinct word only once. This is several times faster, and gives the
            same ids if the tokenizer splits on whitespace and discards it.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    folder.require_new()
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    writer = _TokenFileWriter(
        folder.uri(), definition, end_id, sequence_length, tokens_per_file, by_word
    )

    # The salt lets range partitioning split a heavily duplicated row across partitions.
    tiebreakers = {"content": F.xxhash64("text"), "salt": F.spark_partition_id()}
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), sanitize_utf8(text_col).alias("text")
    )
    sort_keys = [F.col("id").asc_nulls_last(), *tiebreakers]
    sorted_texts = (
        texts.withColumns(tiebreakers)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(*tiebreakers)
    )
    files = materialize(
        map_batches(sorted_texts, writer, "file string, tokens long, sequences long")
    )
    files_with_offsets = running_totals(
        files, ["file"], {name: F.col(name) for name in ("tokens", "sequences")}
    )
    manifest = files_with_offsets.withColumnsRenamed(
        {"tokens_before": "start", "sequences_before": "first_sequence"}
    )
    manifest.drop("tokens_total", "sequences_total").write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``file`` with its counts (``tokens``, ``sequences``) and offsets (``start``, ``first_sequence``)."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, and token ``ids``.

    The ids, including the end id, are packed into one binary value of little-endian unsigned 32-bit integers.
    """
    uri = Folder(spark, path).uri()

    def read_documents(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                with TokenFile(f"{uri}/{entry['file']}") as file:
                    yield from file.documents(entry["start"])

    return map_batches(
        repartition_by_keys(read_manifest(spark, path), "file"),
        read_documents,
        "doc_id long, start long, ids binary",
    )


class TokenFile:
    """Random-access reader for one token file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str) -> None:
        filesystem, path = fs.FileSystem.from_uri(uri)
        self._source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_size = self._reader.get_batch(0).num_rows

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def sequence(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at ``index``."""
        batch_idx, row_idx = divmod(index, self._batch_size)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )

    def documents(self, start: int = 0) -> Batches:
        """Yield this file's rows for ``read_token_files``, given the global offset ``start`` of its first token."""
        pending_ids: list[np.ndarray] = []
        for batch_idx in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_idx)
            doc_ends = (
                np.flatnonzero(batch["document_ends"].flatten())
                + 1
                + sum(map(len, pending_ids))
            )
            pending_ids.append(batch["input_ids"].flatten().to_numpy())
            if len(doc_ends):
                ids = np.concatenate(pending_ids, dtype="<u4")
                offsets = np.append(0, doc_ends)
                columns = [
                    batch["doc_ids"].flatten(),
                    start + offsets[:-1],
                    from_bytes(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])
                pending_ids = [ids[doc_ends[-1] :]]
                start = start + doc_ends[-1]


class TokenSequences(Sequence):
    """Indexable dataset of all token ids and attention masks in a folder, for training without Spark.

    Files are opened lazily, so an instance can be sent to data loader processes.

    Args:
        uri: An absolute path, or a URI that PyArrow can open.
    """

    def __init__(self, uri: str) -> None:
        manifest = pq.read_table(f"{uri}/manifest").sort_by("first_sequence")
        self._files = [f"{uri}/{name}" for name in manifest["file"].to_pylist()]
        self._offsets = sizes_to_offsets(manifest["sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        index = range(len(self))[index]
        file_idx = self._offsets.searchsorted(index, "right") - 1
        return _open_token_file(self._files[file_idx]).sequence(
            int(index - self._offsets[file_idx])
        )


@functools.lru_cache(maxsize=_MAX_OPEN_FILES)
def _open_token_file(uri: str) -> TokenFile:
    return TokenFile(uri)


class _CachingEncoder:
    """A tokenizer that caches the token ids of the first million distinct words, which covers all common words."""

    def __init__(self, definition: str, end_id: int) -> None:
        # Disable tokenizer parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self.id_type = np.min_scalar_type(
            max(end_id, *self._tokenizer.get_vocab().values())
        )

    def encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets."""
        if by_word:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.flatten().dictionary_encode()
            data, offsets = as_bytes(
                self._encode_words(words.dictionary.to_numpy(False)).take(words.indices)
            )
            offsets = offsets[word_lists.offsets.to_numpy()]
        else:
            data, offsets = as_bytes(
                pa.array(self._encode(texts.to_pylist()), pa.large_binary())
            )
        return data.view(self.id_type), offsets // self.id_type.itemsize

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        cached_ids = pa.array(
            map(self._known.get, words), pa.large_binary(), size=len(words)
        )
        cache_misses = words[cached_ids.is_null().to_numpy(False)].tolist()
        ids = self._encode(cache_misses)
        self._known.update(
            itertools.islice(
                zip(cache_misses, ids), _WORD_CACHE_SIZE - len(self._known)
            )
        )
        return pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), pa.array(ids, pa.large_binary())
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        batches = (texts[start : start + 256] for start in range(0, len(texts), 256))
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [
            np.array(encoding.ids, self.id_type).tobytes()
            for encoding in itertools.chain.from_iterable(encodings)
        ]


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str, end_id: int) -> _CachingEncoder:
    """Return a cached encoder shared by all tasks in the worker process."""
    return _CachingEncoder(definition, end_id)


@dataclass(frozen=True)
class _Tokens:
    """A chunk of token ids, its end-of-document mask, and the ids of the documents that end in it."""

    ids: np.ndarray
    ends: np.ndarray
    doc_ids: pa.Array

    def __add__(self, other: "_Tokens") -> "_Tokens":
        doc_ids = pa.concat_arrays([self.doc_ids, other.doc_ids])
        return _Tokens(
            np.append(self.ids, other.ids), np.append(self.ends, other.ends), doc_ids
        )

    def split(self, count: int) -> tuple["_Tokens", "_Tokens"]:
        """Split into the first ``count`` tokens and the remainder."""
        num_head_docs = np.count_nonzero(self.ends[:count])
        head = _Tokens(
            self.ids[:count], self.ends[:count], self.doc_ids[:num_head_docs]
        )
        return head, _Tokens(
            self.ids[count:], self.ends[count:], self.doc_ids[num_head_docs:]
        )

    def as_sequences(self, length: int) -> pa.RecordBatch:
        """Pack the tokens into fixed-length token file rows, padding the last one."""
        padding = (0, -len(self.ids) % length)
        flat_columns = {
            "input_ids": self.ids,
            "attention_mask": np.ones(len(self.ids), bool),
            "document_ends": self.ends,
        }
        list_columns = {
            name: pa.FixedSizeListArray.from_arrays(
                np.pad(flat_columns[name], padding), length
            )
            for name in flat_columns
        }
        doc_id_offsets = np.searchsorted(
            np.flatnonzero(self.ends), np.arange(0, len(self.ids) + length, length)
        )
        return pa.record_batch(
            {
                **list_columns,
                "doc_ids": pa.ListArray.from_arrays(doc_id_offsets, self.doc_ids),
            }
        )


@dataclass(frozen=True)
class _TokenFileWriter:
    """Writes a task's sorted rows of ``id`` and ``text`` to token files whose names sort in the same order."""

    uri: str
    definition: Broadcast
    end_id: int
    sequence_length: int
    tokens_per_file: int
    by_word: bool

    def __call__(self, batches: Batches) -> Batches:
        chunks = map(self._tokens, pieces(batches, piece_bytes=_CHUNK_BYTES))
        for file_idx, first_chunk in enumerate(chunks):
            file_name = f"tokens-{TaskContext.get().partitionId():08}-{file_idx:06}-{uuid.uuid4().hex}.arrow"
            num_tokens = self._write(file_name, first_chunk, chunks)
            num_sequences = -(-num_tokens // self.sequence_length)
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "tokens": [num_tokens],
                    "sequences": [num_sequences],
                }
            )

    def _tokens(self, batch: pa.RecordBatch) -> _Tokens:
        ids, offsets = _get_encoder(self.definition.value, self.end_id).encode(
            batch["text"], self.by_word
        )
        is_doc_end = np.zeros(len(ids) + len(batch), bool)
        is_doc_end[offsets[1:] + np.arange(len(batch))] = True
        return _Tokens(
            np.insert(ids, offsets[1:], self.end_id), is_doc_end, batch["id"]
        )

    def _write(
        self, file_name: str, pending: _Tokens, chunks: Iterator[_Tokens]
    ) -> int:
        """Write chunks to one file until it is full or the input ends, and return its token count."""
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(folder)
        tokens_per_batch = SEQUENCES_PER_BATCH * self.sequence_length
        num_tokens = len(pending.ids)
        schema = pending.split(0)[0].as_sequences(self.sequence_length).schema
        with filesystem.open_output_stream(
            f"{folder}/{file_name}"
        ) as sink, pa.ipc.new_file(sink, schema) as writer:
            while True:
                while len(pending.ids) > tokens_per_batch:
                    full_batch, pending = pending.split(tokens_per_batch)
                    writer.write_batch(full_batch.as_sequences(self.sequence_length))
                if (
                    num_tokens >= self.tokens_per_file
                    or (chunk := next(chunks, None)) is None
                ):
                    writer.write_batch(pending.as_sequences(self.sequence_length))
                    return num_tokens
                pending, num_tokens = pending + chunk, num_tokens + len(chunk.ids)
