"""Pack tokenized documents into fixed-length rows using best-fit-decreasing bin packing.

Only documents longer than a row are split, and no tokens are dropped (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). Each task packs blocks of documents in input order,
which avoids a shuffle and preserves curriculum order across blocks.
"""

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logtally.llm.arrays import sizes_to_offsets, iter_slices
from logtally.llm.frames import sanitize_text
from logtally.sources.scratch import save_table

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SEGMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "ordinal": pa.int32(), "start": pa.int64()}
)
_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "block": pa.int32(),
        "row": pa.int32(),
        "n_tokens": pa.int32(),
        "dtype": pa.string(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "segments": pa.list_(_SEGMENT_TYPE),
    }
)
_MAX_BLOCK_DOCUMENTS = 1 << 16
_SLICE_BYTES = 8 << 20
# Much longer runs of whitespace or non-whitespace stall the tokenizer or overflow its stack.
_MAX_RUN_CHARS = 8192
_RUN_PATTERN = re.compile(rf"\s{{1,{_MAX_RUN_CHARS}}}|\S{{1,{_MAX_RUN_CHARS}}}")

TokenizedDocument = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The ID after the highest rank is the EOS and padding token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a rank file, by default from ``TOKENIZER_DIR``. Only the driver needs the file."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    def encoding(self) -> tiktoken.Encoding:
        """Build a tokenizer with no special tokens."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    row_tokens: int = 2048,
    block_tokens: int = 1 << 22,
    shard: Column | None = None,
) -> DataFrame:
    """Tokenize each text in full, append the EOS token, and pack the token IDs into rows.

    Null texts are skipped, empty texts produce only the EOS token, and duplicate rows are each
    packed. Chunks of equal length are placed in input order.

    Args:
        docs: Input documents. Columns other than ``doc_id`` and ``text`` are ignored.
        vocabulary: BPE vocabulary used for tokenization.
        row_tokens: Sequence length of each packed row.
        block_tokens: Approximate number of tokens packed together, which bounds task memory.
        shard: A shard label, such as ``storage_order_label()``. Blocks never span two labels.

    Returns:
        One row per packed sequence, keyed and ordered by ``shard``, ``block`` and ``row``.
        ``input_ids`` and ``position_ids`` each hold ``row_tokens`` values of NumPy type ``dtype``;
        values after the first ``n_tokens`` are padding. ``cu_seqlens`` holds the segment
        boundaries, and position IDs reset at each one. ``segments`` holds each segment's
        ``doc_id``, ``ordinal`` (document index in the block) and ``start`` (token offset in the
        document).
    """
    if row_tokens < 1:
        raise ValueError(f"A row must hold at least one token, not {row_tokens}")
    end_id = vocabulary.end_id
    dtype = np.dtype("<u2" if max(end_id, row_tokens - 1) < 2**16 else "<u4")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_blocks(_tokenize(batches, vocabulary, dtype), block_tokens)
        for block_index, (shard_label, block) in enumerate(blocks):
            block_fields = {
                "shard": shard_label,
                "block": block_index,
                "dtype": dtype.str,
            }
            rows = [
                block_fields | row
                for row in _pack_block(block, row_tokens, end_id, dtype)
            ]
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    partition_label = F.format_string("%07d", F.spark_partition_id())
    shard_label = (
        partition_label if shard is None else F.concat_ws("/", shard, partition_label)
    )
    texts_df = docs.where("text IS NOT NULL").select(
        shard_label.alias("shard"), "doc_id", sanitize_text()
    )
    return texts_df.mapInArrow(pack_partition, from_arrow_schema(_SCHEMA))


def write_packed(
    docs: DataFrame, vocabulary: Vocabulary, path: str, **options
) -> DataFrame:
    """Write the output of ``pack_documents`` to a new Parquet table and return that table."""
    return save_table(pack_documents(docs, vocabulary, **options), path)


def storage_order_label() -> Column:
    """Return a ``shard`` label that preserves the row order of a sorted table written by Spark."""
    part_number = F.regexp_extract(F.input_file_name(), r"/part-(\d+)[^/]*$", 1)
    return F.format_string(
        "%s-%015d", F.lpad(part_number, 7, "0"), F.input_file_block_start()
    )


def as_matrix(packed: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` of one or more rows into a data loader matrix."""
    data = b"".join(packed[column].to_pylist())
    return np.frombuffer(data, packed["dtype"][0].as_py()).reshape(len(packed), -1)


def encode_texts(texts: pa.Array, encoding: tiktoken.Encoding) -> Iterator[np.ndarray]:
    """Yield the token IDs of each text, encoding each distinct word in the batch only once.

    Under ``SPLIT_PATTERN``, no token spans a visible character followed by a space, so splitting
    there does not change the token IDs. Whitespace or non-whitespace runs longer than 8,192
    characters are encoded in chunks of that length, which still decode to the same text.
    """
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    text_offsets = sizes_to_offsets([len(text) for text in text_bytes])
    data = np.frombuffer(b"".join(text_bytes), np.uint8)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(word_offsets) - 1, buffers
    ).dictionary_encode()

    token_ids, token_counts = array("I"), array("I")
    encode = encoding.encode_ordinary
    for word in words.dictionary.to_numpy(zero_copy_only=False):
        word_tokens = (
            encode(word)
            if len(word) < _MAX_RUN_CHARS
            else [*chain(*map(encode, _split_long_runs(word)))]
        )
        token_ids.extend(word_tokens)
        token_counts.append(len(word_tokens))
    tokens_by_word = pa.ListArray.from_arrays(
        sizes_to_offsets(token_counts), np.frombuffer(token_ids, np.uint32)
    )
    for start, end in pairwise(np.searchsorted(word_offsets, text_offsets)):
        yield tokens_by_word.take(words.indices[start:end]).values.to_numpy()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign items, largest first, to the tightest-fitting bin and return each bin's indices."""
    bins: list[list[int]] = []
    open_bins = _OpenBins(capacity)
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        free_space, bin_index = open_bins.take(sizes[index]) or (capacity, len(bins))
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(index)
        open_bins.put(free_space - sizes[index], bin_index)
    return bins


class _OpenBins:
    """Bins indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def put(self, free_space: int, bin_index: int) -> None:
        self._by_room.setdefault(free_space, []).append(bin_index)
        self._set(free_space, free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(free_space, bin_index)``, or return None."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        free_space = node - self._leaves
        bin_index = self._by_room[free_space].pop()
        if not self._by_room[free_space]:
            self._set(free_space, 0)
        return free_space, bin_index

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        self._most[node] = value
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _split_long_runs(text: str) -> list[str]:
    split_points = (
        run.end()
        for run in _RUN_PATTERN.finditer(text)
        if len(run[0]) == _MAX_RUN_CHARS
    )
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]


def _tokenize(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, dtype: np.dtype
) -> Iterator[tuple[str, TokenizedDocument]]:
    encoding = vocabulary.encoding()
    end_id = vocabulary.end_id
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            shard_labels, doc_ids, texts = batch[row_slice].columns
            token_ids = (
                np.append(ids, end_id).astype(dtype)
                for ids in encode_texts(texts, encoding)
            )
            yield from zip(
                shard_labels.to_pylist(), zip(doc_ids.to_pylist(), token_ids)
            )


def _iter_blocks(
    documents: Iterable[tuple[str, TokenizedDocument]], block_tokens: int
) -> Iterator[tuple[str, list[TokenizedDocument]]]:
    current_shard, block, token_count = "", [], 0
    for shard_label, document in documents:
        if block and (
            shard_label != current_shard
            or token_count >= block_tokens
            or len(block) == _MAX_BLOCK_DOCUMENTS
        ):
            yield current_shard, block
            block, token_count = [], 0
        current_shard = shard_label
        block.append(document)
        token_count += len(document[1])
    if block:
        yield current_shard, block


def _pack_block(
    block: list[TokenizedDocument], row_tokens: int, end_id: int, dtype: np.dtype
) -> Iterator[dict]:
    segments, chunks = [], []
    for ordinal, (doc_id, token_ids) in enumerate(block):
        for start in range(0, len(token_ids), row_tokens):
            segments.append((doc_id, ordinal, start))
            chunks.append(token_ids[start : start + row_tokens])
    bins = best_fit_decreasing([len(chunk) for chunk in chunks], row_tokens)

    # Bin packing puts the longest chunks first, so sort rows by earliest chunk to follow input order.
    for row_index, chunk_indices in enumerate(sorted(bins, key=min)):
        offsets = sizes_to_offsets(
            [len(chunks[index]) for index in chunk_indices]
        ).tolist()
        token_ids = np.full(row_tokens, end_id, dtype)
        position_ids = np.zeros(row_tokens, dtype)
        for index, start, end in zip(chunk_indices, offsets, offsets[1:]):
            token_ids[start:end] = chunks[index]
            position_ids[start:end] = np.arange(end - start)
        yield {
            "row": row_index,
            "n_tokens": offsets[-1],
            "input_ids": token_ids.tobytes(),
            "position_ids": position_ids.tobytes(),
            "cu_seqlens": offsets,
            "segments": [segments[index] for index in chunk_indices],
        }
