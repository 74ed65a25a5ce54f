"""Compute corpus-wide counts for the hashes in each block of a corpus.

Each block sends its distinct hashes and local counts to range-partitioned shards. A shard merges its requests
into one sorted array and responds to every sender. Shards have a fixed size, so their number grows with the
corpus, and a block that addressed millions of them would send one message per hash. To limit fan-out, requests
are routed through an aggregation tree. A relay merges the requests of several senders for a wide hash range,
forwards them, and routes the responses back. Each relay has roughly the same load as a shard, and the counts
are exact at any tree depth.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from modelyard.scratch import materialize, temporary_tables

MAX_FAN_OUT = 2048
REQUEST_SCHEMA = "sender long, range long, gaps binary, counts binary"
RESPONSE_SCHEMA = "sender long, range long, counts binary"
TOTALS_SCHEMA = "gaps binary, counts binary"

_HEADER_FORMAT = "<QB"


@dataclass(frozen=True)
class AggregationTree:
    """Tree that routes count requests from blocks to shards.

    Attributes:
        shard_span: Size of the hash range assigned to each shard.
        fan_out: Maximum number of requests that a block or relay sends.
        n_relay_levels: Number of relay levels between the blocks and the shards.
        width: Number of counts per hash. If greater than one, counts have shape ``(width, n_hashes)``.
        elects: Whether to elect a leader block per hash. If set, each response is twice the total, plus one for
            exactly one of the requesting blocks.
    """

    shard_span: int
    fan_out: int
    n_relay_levels: int
    width: int = 1
    elects: bool = False

    @classmethod
    def of(cls, n_hashes: int, min_shards: int) -> AggregationTree:
        """Build the shallowest tree that partitions ``[0, n_hashes)`` into at least ``min_shards`` shards."""
        depth = next(depth for depth in count(1) if MAX_FAN_OUT**depth >= min_shards)
        fan_out = next(fan_out for fan_out in count(1) if fan_out**depth >= min_shards)
        return cls(-(-n_hashes // fan_out**depth), fan_out, depth - 1)

    @property
    def n_shards(self) -> int:
        """Number of shards, which are the leaves of the tree."""
        return self.fan_out * self._shards_per_range

    @property
    def range_span(self) -> np.uint64:
        """Number of hash values covered by one request ``range``."""
        return np.uint64(self.shard_span * self._shards_per_range)

    @property
    def _shards_per_range(self) -> int:
        return self.fan_out**self.n_relay_levels

    @property
    def _below(self) -> AggregationTree:
        return replace(self, n_relay_levels=self.n_relay_levels - 1)

    def ask(self, sender: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build :data:`REQUEST_SCHEMA` rows for a non-empty array of distinct, ascending hashes.

        A negative sender contributes counts but gets no response. A block can retract counts by sending as ``~sender``.
        """
        ranges, offsets = np.divmod(
            hashes.astype(np.uint64, copy=False), self.range_span
        )
        ranges, starts = np.unique(ranges.view(np.int64), return_index=True)
        return pa.table(
            {
                "sender": np.full(len(ranges), sender),
                "range": ranges,
                "gaps": [pack_sorted(part) for part in np.split(offsets, starts[1:])],
                "counts": [
                    pack(part) for part in np.split(counts, starts[1:], axis=-1)
                ],
            }
        )

    def answer(
        self,
        requests: DataFrame,
        summarize: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[DataFrame, DataFrame]:
        """Aggregate the requests and return the :data:`RESPONSE_SCHEMA` rows and the per-shard summaries.

        Each summary holds the packed result of ``summarize(hashes, counts)`` in its ``counts`` column. Both outputs
        are materialized, so ``requests`` is evaluated only once.
        """
        if not self.n_relay_levels:
            results = requests.groupBy("range").applyInArrow(
                lambda group: self._count(group, summarize), RESPONSE_SCHEMA
            )
            results = materialize(results)
            return results.filter("sender IS NOT NULL"), results.filter(
                "sender IS NULL"
            ).select("counts")

        def route_responses(group: pa.Table, relay_responses: pa.Table) -> pa.Table:
            return self._replies(
                group,
                decode_response_counts(relay_responses, self.width),
                self._merge(group)[2],
            )

        with temporary_tables(requests.sparkSession) as materialize_temp:
            by_relay = materialize_temp(self._with_relay(requests)).groupBy("relay")
            responses, summaries = self._below.answer(
                by_relay.applyInArrow(self._pass_on(), REQUEST_SCHEMA), summarize
            )
            return (
                materialize(
                    by_relay.cogroup(responses.groupBy("sender")).applyInArrow(
                        route_responses, RESPONSE_SCHEMA
                    )
                ),
                summaries,
            )

    def totals(self, requests: DataFrame) -> DataFrame:
        """Return one row per shard with its sorted, delta-encoded hashes (``gaps``) and their packed ``counts``."""
        if self.n_relay_levels:
            by_relay = self._with_relay(requests).groupBy("relay")
            return self._below.totals(
                by_relay.applyInArrow(self._pass_on(), REQUEST_SCHEMA)
            )

        def aggregate_shard(group: pa.Table) -> pa.Table:
            hashes, counts, _ = self._merge(group)
            return pa.table({"gaps": [pack_sorted(hashes)], "counts": [pack(counts)]})

        return requests.groupBy("range").applyInArrow(aggregate_shard, TOTALS_SCHEMA)

    def _with_relay(self, requests: DataFrame) -> DataFrame:
        n_relays = self._shards_per_range
        block_id = expr("greatest(sender, ~sender)")
        return requests.withColumn(
            "relay", col("range") * n_relays + pmod(xxhash64(block_id), lit(n_relays))
        )

    def _pass_on(self) -> Callable[[pa.Table], pa.Table]:
        return lambda requests: self._below.ask(
            requests["relay"][0].as_py(), *self._merge(requests)[:2]
        )

    def _count(
        self,
        requests: pa.Table,
        summarize: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> pa.Table:
        hashes, counts, request_indices = self._merge(requests)
        responses = self._replies(
            requests, 2 * counts + 1 if self.elects else counts, request_indices
        )
        summary = pa.Table.from_pylist(
            [{"counts": pack(summarize(hashes, counts))}], responses.schema
        )
        return pa.concat_tables([responses, summary])

    def _merge(
        self, requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Merge one range's requests into sorted distinct hashes, summed counts and per-request indices into both."""
        parts = [unpack_sorted(gaps) for gaps in requests["gaps"].to_pylist()]
        hashes = np.concatenate(parts)
        hashes.sort()
        hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
        counts = _reshape_rows(np.zeros(self.width * len(hashes), np.int64), self.width)
        parts = [np.searchsorted(hashes, part).astype(np.int32) for part in parts]
        for indices, local_counts in zip(parts, requests["counts"].to_pylist()):
            counts[..., indices] += unpack(local_counts, self.width)
        hashes += np.uint64(
            requests["range"][0].as_py() * self.shard_span * self._shards_per_range
        )
        return hashes, counts, parts

    def _replies(
        self, requests: pa.Table, counts: np.ndarray, request_indices: list[np.ndarray]
    ) -> pa.Table:
        needs_response = requests["sender"].to_numpy() >= 0
        requests = requests.select(["sender", "range"]).filter(needs_response)
        packed = []
        for indices in compress(request_indices, needs_response):
            packed.append(pack(counts[..., indices]))
            if self.elects:
                counts[..., indices] &= ~1
        return requests.append_column("counts", pa.array(packed, pa.binary()))


def decode_response_counts(responses: pa.Table, width: int = 1) -> np.ndarray:
    """Decode all responses to one sender into the total for each requested hash, in ascending hash order."""
    parts = [
        unpack(counts, width)
        for counts in responses.sort_by("range")["counts"].to_pylist()
    ]
    return np.concatenate(
        [_reshape_rows(np.zeros(0, np.int64), width), *parts], axis=-1
    )


def pack(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them with zstd."""
    values = values.ravel().astype("<u8", copy=False)
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, 8).T[:width].tobytes()
    return struct.pack(_HEADER_FORMAT, len(values), width) + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(packed: bytes, n_rows: int = 1) -> np.ndarray:
    """Decode the output of :func:`pack` into a flat array, or a 2D array if ``n_rows`` is greater than one."""
    length, width = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], length * width, "zstd", asbytes=True
    )
    values = np.zeros((length, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, length)
    ):
        values[:, byte_index] = plane
    return _reshape_rows(values.view("<i8").ravel(), n_rows)


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Delta-encode ascending unsigned hashes, starting from zero, and compress them."""
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(gaps: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_sorted`."""
    return np.cumsum(unpack(gaps).view(np.uint64))


def _reshape_rows(values: np.ndarray, n_rows: int) -> np.ndarray:
    return values if n_rows == 1 else values.reshape(n_rows, -1)
