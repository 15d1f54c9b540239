"""Exact substring deduplication: remove passages that already occur in an earlier document anywhere in the corpus.

The Burrows-Wheeler transform (BWT) of a corpus does not fit on one machine, so the index is sharded, with all
occurrences of a window in the same shard. Documents are hash-partitioned into blocks, followed by four shuffles:

1. Blocks count the anchors of their segments (see ``segments``), and anchor buckets sum the counts.
2. Buckets send each block its anchors that occur more than once. A window with any other anchor is unique.
3. Blocks send those segments to their anchor's shard, each distinct segment once. To limit skew, the segments of
   a hot anchor are split into single windows and partitioned by window hash.
4. Shards build the BWT of their segments, derive longest common prefixes up to the minimum length,
   and send each block the spans of its windows that also occur in an earlier document.

Hashes are only used for routing, so a collision adds work but does not affect the result. Each shuffled row holds
the packed records from one sender to one receiver.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    span_coverage_mask,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    runs,
    mask_to_text_spans,
)
from barcast.llm.dealing import Dealing
from barcast.llm.documents import doc_id, text_or_empty
from barcast.llm.segments import (
    MAX_WINDOWS_PER_SEGMENT,
    contents,
    find_segments,
    rolling_hashes,
)
from barcast.llm.suffixes import build_bounded_lcp_array, burrows_wheeler

_MESSAGE_SCHEMA = (
    "receiver long, sender long, records binary, text binary, spans binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary, copies long"

# An anchor's high bits select its bucket, and its low 32 bits are its tag within that bucket.
_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("load", "<u2")])
_SHARED_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("hot", "?")])
_SEGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<u4"), ("windows", "u1"), ("lane", "u1")]
)
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("end", "<u4")])

# Approximate input size of each BWT, chosen so that its randomly accessed arrays stay in the CPU cache.
_TRANSFORM_BYTES = 1 << 16

_MAX_DOC_ID = np.iinfo(np.int64).max
_BLOCK_SORT_KEYS = [("doc_id", "ascending"), ("text", "ascending")]


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 << 20,
    hot_segments: int = 32_768,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed spans of its UTF-8 bytes) and ``kept``
    (the remaining bytes, possibly cut mid-character). Matches never cross documents and are found in the original input.

    A task processes about ``block_bytes`` of text at a time, or one longer document. An anchor with more than
    ``hot_segments`` segments is spread across all shards, and a row whose duplicates would overload a task is
    processed once. None of this affects the result.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated against each
    other, and null ids sort last. Other columns are ignored, and an empty input gives an empty result.
    """
    if min_length < 1 or hot_segments >= np.iinfo(_ANCHOR_DTYPE["load"]).max:
        raise ValueError("min_length must be positive and hot_segments below 65,535")
    partitioning = Dealing.of(
        docs, F.octet_length(text_or_empty()) + min_length, block_bytes
    )
    texts = partitioning.folded(docs.select(doc_id(), text_or_empty()))
    stages = _DeduplicationStages(min_length, partitioning.parts, hot_segments)

    def group_by_block():
        # All three calls plan the same exchange, so Spark runs it once and reuses it.
        return texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(stages.parts))
        ).groupBy("block")

    anchors = group_by_block().applyInArrow(
        lambda block: stages.count_anchors(block), _MESSAGE_SCHEMA
    )
    shared_anchors = anchors.groupBy("receiver").applyInArrow(
        lambda bucket: stages.find_shared_anchors(bucket), _MESSAGE_SCHEMA
    )
    cogrouped = group_by_block().cogroup(shared_anchors.groupBy("receiver"))
    segments = cogrouped.applyInArrow(
        lambda block, answers: stages.send_segments(block, answers), _MESSAGE_SCHEMA
    )
    duplicate_spans = segments.groupBy("receiver").applyInArrow(
        lambda shard: stages.find_repeats(shard), _MESSAGE_SCHEMA
    )
    return partitioning.unfolded(
        group_by_block()
        .cogroup(duplicate_spans.groupBy("receiver"))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    ).drop("copy")


@dataclass(frozen=True)
class _DeduplicationStages:
    """The stages applied to document blocks, anchor buckets and index shards; there are ``parts`` of each."""

    window: int
    parts: int
    hot_segments: int

    def count_anchors(self, block: pa.Table) -> pa.Table:
        """Compute each anchor's load: its number of distinct segments, or at least 2 if it occurs more than once."""
        _, data, offsets = _sort_block(block)
        segments = find_segments(data, offsets, self.window)
        routing_keys = self._addresses(segments.anchors)
        variants = pa.table({"address": routing_keys, "variant": segments.variants})
        variants = variants.group_by(
            ["address", "variant"], use_threads=False
        ).aggregate([([], "count_all")])
        order = np.argsort(variants["address"].to_numpy())
        routing_keys = variants["address"].to_numpy()[order]
        counts = variants["count_all"].to_numpy()[order]
        run_starts = np.flatnonzero(run_start_mask(routing_keys))
        loads = np.maximum(
            np.diff(run_starts, append=len(order)), np.minimum(counts[run_starts], 2)
        )
        records = _build_records(
            _ANCHOR_DTYPE,
            routing_keys[run_starts],
            np.minimum(loads, np.iinfo(_ANCHOR_DTYPE["load"]).max),
        )
        return _build_message_table(
            block["block"][0],
            _encode_by_receiver(routing_keys[run_starts] >> 32, "records", records),
        )

    def find_shared_anchors(self, bucket: pa.Table) -> pa.Table:
        """Send each block its anchors that occur more than once in the corpus."""
        anchors, senders = _decode_messages(bucket, "records", _ANCHOR_DTYPE)
        group_ids = (
            pa.array(anchors["tag"].copy()).dictionary_encode().indices.to_numpy()
        )
        loads = np.bincount(group_ids, anchors["load"])[group_ids]
        is_shared = loads > 1
        records = _build_records(
            _SHARED_ANCHOR_DTYPE,
            anchors["tag"][is_shared],
            loads[is_shared] > self.hot_segments,
        )
        return _build_message_table(
            bucket["receiver"][0],
            _encode_by_receiver(senders[is_shared], "records", records),
        )

    def send_segments(self, block: pa.Table, answers: pa.Table) -> pa.Table:
        """Send the first occurrence of each segment with a shared anchor. Later duplicates are sent only as spans."""
        doc_ids, data, offsets = _sort_block(block)
        starts, window_counts, routing_keys = self._shared_segments(
            data, offsets, answers
        )
        lengths = window_counts + self.window - 1
        segment_doc_ids = doc_ids[np.searchsorted(offsets, starts, "right") - 1]
        encoded = contents(data, starts, lengths).dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_doc_ids = _min_per_code(codes, segment_doc_ids)[codes]

        send_indices = np.flatnonzero(segment_doc_ids == min_doc_ids)
        send_indices = send_indices[
            np.argsort(routing_keys[send_indices] >> 32, kind="stable")
        ]
        records = _build_records(
            _SEGMENT_DTYPE,
            segment_doc_ids[send_indices],
            starts[send_indices],
            window_counts[send_indices],
            routing_keys[send_indices],
        )
        text, text_offsets = get_bytes_and_offsets(
            encoded.dictionary.take(codes[send_indices])
        )
        shard_ids = routing_keys[send_indices] >> 32
        compress = zstandard.ZstdCompressor(level=1).compress
        rows = _encode_by_receiver(shard_ids, "records", records)
        for row, (start, end) in zip(rows, runs(shard_ids), strict=True):
            row["text"] = compress(text[text_offsets[start] : text_offsets[end]])

        is_duplicate = segment_doc_ids > min_doc_ids
        block_id = block["block"][0]
        spans = _build_records(
            _SPAN_DTYPE,
            *merge_spans(starts[is_duplicate], (starts + lengths)[is_duplicate]),
        )
        return _build_message_table(
            block_id, [*rows, {"receiver": block_id.as_py(), "spans": _encoded(spans)}]
        )

    def find_repeats(self, shard: pa.Table) -> pa.Table:
        """Send each block the spans of its windows that also occur in an earlier document."""
        segments, senders = _decode_messages(shard, "records", _SEGMENT_DTYPE)
        decompress = zstandard.ZstdDecompressor().decompress
        text = b"".join(
            decompress(payload) for payload in shard["text"].to_pylist() if payload
        )
        lengths = segments["windows"].astype(np.int64) + self.window - 1
        encoded = to_binary_array(
            np.frombuffer(text, np.uint8), lengths
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_doc_ids = _min_per_code(codes, segments["doc_id"])
        lanes = _min_per_code(codes, segments["lane"].astype(np.int64))

        is_duplicate_window = self._repeated_windows(
            encoded.dictionary, min_doc_ids, lanes
        )[codes]
        is_duplicate_segment = segments["doc_id"] > min_doc_ids[codes]
        is_duplicate_window[is_duplicate_segment] = False
        segment_indices, window_offsets = np.nonzero(is_duplicate_window)
        # Pack the block id into the high bits so that spans from different blocks are never merged.
        global_starts = (senders << 32) + segments["start"]
        starts = np.concatenate(
            [
                global_starts[is_duplicate_segment],
                global_starts[segment_indices] + window_offsets,
            ]
        )
        ends = starts + np.concatenate(
            [lengths[is_duplicate_segment], np.full(len(segment_indices), self.window)]
        )
        starts, ends = merge_spans(starts, ends)
        forwarded_row = {
            "receiver": shard["receiver"][0].as_py(),
            "spans": _encoded(_decode_messages(shard, "spans", _SPAN_DTYPE)[0]),
        }
        rows = _encode_by_receiver(
            starts >> 32, "spans", _build_records(_SPAN_DTYPE, starts, ends)
        )
        return _build_message_table(shard["receiver"][0], [*rows, forwarded_row])

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to routing keys, with the partition id in the high bits and the tag in the low 32 bits."""
        return (hashes % np.uint64(self.parts << 32)).astype(np.int64)

    def _shared_segments(
        self, data: np.ndarray, offsets: np.ndarray, answers: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the start offsets, window counts and routing keys of the segments that may contain a duplicate."""
        anchors, bucket_ids = _decode_messages(answers, "records", _SHARED_ANCHOR_DTYPE)
        segments = find_segments(data, offsets, self.window)
        routing_keys = self._addresses(segments.anchors)
        anchor_indices = (
            pc.index_in(routing_keys, pa.array((bucket_ids << 32) + anchors["tag"]))
            .fill_null(len(anchors))
            .to_numpy()
        )
        is_hot = np.append(anchors["hot"], False)[anchor_indices]
        is_shared_not_hot = (anchor_indices < len(anchors)) & ~is_hot
        candidates = [
            (
                segments.starts[is_shared_not_hot],
                segments.windows[is_shared_not_hot],
                routing_keys[is_shared_not_hot],
            )
        ]
        if is_hot.any():
            window_starts = concat_ranges(
                segments.starts[is_hot], segments.windows[is_hot]
            )
            candidates.append(
                (
                    window_starts,
                    np.ones_like(window_starts),
                    self._addresses(rolling_hashes(data, self.window)[window_starts]),
                )
            )
        return tuple(map(np.concatenate, zip(*candidates, strict=True)))

    def _repeated_windows(
        self, segments: pa.Array, doc_ids: np.ndarray, lanes: np.ndarray
    ) -> np.ndarray:
        """Return a segment-by-window mask of the windows that also occur in a segment with a smaller document id.

        Identical windows share a lane (a sub-partition of the shard), so each batch of lanes gets its own BWT.
        """
        is_duplicate = np.zeros((len(segments), MAX_WINDOWS_PER_SEGMENT), bool)
        order = np.argsort(lanes, kind="stable")
        lane_bytes = np.bincount(lanes, pc.binary_length(segments).to_numpy()).astype(
            np.int64
        )
        for start, end in runs(
            (lengths_to_offsets(lane_bytes) // _TRANSFORM_BYTES)[lanes[order]]
        ):
            batch_indices = order[start:end]
            data, offsets = get_bytes_and_offsets(segments.take(batch_indices))
            bwt, suffix_array = burrows_wheeler(data)
            interval_ids = np.empty_like(suffix_array)
            interval_ids[suffix_array] = np.cumsum(
                build_bounded_lcp_array(bwt, self.window) < self.window
            )
            window_counts = np.diff(offsets) - self.window + 1
            codes = interval_ids[concat_ranges(offsets[:-1], window_counts)]
            segment_indices = np.repeat(batch_indices, window_counts)
            window_offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
            is_duplicate[segment_indices, window_offsets] = (
                _min_per_code(codes, doc_ids[segment_indices])[codes]
                < doc_ids[segment_indices]
            )
        return is_duplicate


def _remove_spans(block: pa.Table, answers: pa.Table) -> pa.Table:
    _, data, offsets = _sort_block(block)
    spans, _ = _decode_messages(answers, "spans", _SPAN_DTYPE)
    is_removed = span_coverage_mask(spans["start"], spans["end"], len(data))
    deduplicated_texts = [
        data[start:end][~is_removed[start:end]].tobytes()
        for start, end in pairwise(offsets)
    ]
    order = pc.sort_indices(block, _BLOCK_SORT_KEYS)
    return pa.table(
        {
            "doc_id": block["doc_id"].take(order),
            "n_bytes": np.diff(offsets),
            "removed": mask_to_text_spans(is_removed, offsets),
            "kept": pa.array(deduplicated_texts, pa.binary()),
            "copies": block["copies"].take(order),
        }
    )


def _sort_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's ids, bytes and text offsets in an order that is deterministic across stages and retries."""
    block = block.sort_by(_BLOCK_SORT_KEYS)
    return block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), *get_bytes_and_offsets(
        block["text"].combine_chunks()
    )


def _min_per_code(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(codes.max(initial=-1) + 1, _MAX_DOC_ID)
    np.minimum.at(min_values, codes, np.ascontiguousarray(values))
    return min_values


def _build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Pack columns into a structured array. Values wider than their field are truncated to the low bits."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _encoded(records: np.ndarray) -> bytes:
    """Serialize records with byte stream split encoding, which compresses better in the shuffle than row order."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes()


def _encode_by_receiver(
    receivers: np.ndarray, column: str, records: np.ndarray
) -> list[dict]:
    return [
        {"receiver": int(receivers[start]), column: _encoded(records[start:end])}
        for start, end in runs(receivers)
    ]


def _build_message_table(sender: pa.Scalar, rows: list[dict]) -> pa.Table:
    columns = {"receiver": pa.array([row["receiver"] for row in rows], pa.int64())}
    columns["sender"] = pa.repeat(sender, len(rows))
    for name in ("records", "text", "spans"):
        columns[name] = pa.array([row.get(name, b"") for row in rows], pa.binary())
    return pa.table(columns)


def _decode_messages(
    messages: pa.Table, column: str, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode one column of all messages and return the records and the sender of each."""
    data, offsets = get_bytes_and_offsets(messages[column].combine_chunks())
    decoded = np.empty_like(data)
    for start, end in pairwise(offsets):
        decoded[start:end] = data[start:end].reshape(dtype.itemsize, -1).T.ravel()
    return decoded.view(dtype), np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // dtype.itemsize
    )
