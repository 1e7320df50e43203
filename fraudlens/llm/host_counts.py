"""Count the pages containing each suffix prefix across all groups of a host, in two exchanges.

Most prefixes are unique, so groups first compare only their minimizers (``marks``), of which there are fewer, and
their page content hashes. Equal prefixes have equal minimizers, so no prefix shared by two groups is missed. Each
group then counts the prefixes with a shared minimizer, skipping pages also in an earlier group, and the counts are
summed.

Values are shuffled as messages (``parcels``): rows of compressed arrays sent from a group to one of its host's hash
buckets and back. The bucket count grows with the host's group count, and a group sends each value only once,
regardless of its frequency.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

GROUPS_PER_BUCKET = 16

# Every page contains the empty prefix, so the count for this key is the host's distinct page count.
_EMPTY_PREFIX, _NO_RANK = 0, -1

_ROUTING_SCHEMA = "host string, group bigint, bucket bigint"
_MINIMIZERS_SCHEMA = f"{_ROUTING_SCHEMA}, marks binary, contents binary"
_COUNTS_SCHEMA = f"{_ROUTING_SCHEMA}, keys binary, ranks binary, pages binary"
_SUMS_SCHEMA = f"{_ROUTING_SCHEMA}, ranks binary, pages binary"

# These arrays are sent in ascending order, so their deltas compress better than their raw values.
_DELTA_ENCODED_COLUMNS = ("marks", "keys", "ranks")


class Prefixes(NamedTuple):
    """A group's distinct page content hashes, plus the page index, hash and minimizer of each suffix prefix."""

    contents: np.ndarray
    pages: np.ndarray
    keys: np.ndarray
    marks: np.ndarray


class HostCounts:
    """Host-wide page counts returned to one group, for prefixes where other groups add to its local count.

    A prefix is identified by its rank among the group's sorted keys, which is much more compact than the key.
    """

    def __init__(self, parcels: pa.Table):
        (_, ranks), (_, page_counts) = _unpack_messages(
            parcels, "ranks"
        ), _unpack_messages(parcels, "pages")
        self._ranks = ranks[ranks != _NO_RANK]
        self._pages = page_counts[ranks != _NO_RANK]
        self.size = int(page_counts[ranks == _NO_RANK].sum())

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Given all of the group's keys, return host-wide distinct page counts, or 0 where the local count is complete."""
        reported_keys = pa.array(np.sort(keys)[self._ranks])
        return np.append(self._pages, 0)[
            pc.index_in(keys, reported_keys).fill_null(-1).to_numpy()
        ]


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _compress_array(values: np.ndarray, name: str) -> bytes:
    """Serialize an array as a length prefix followed by its byte-shuffled, zstd-compressed values."""
    encoded = (
        np.diff(values, prepend=0) if name in _DELTA_ENCODED_COLUMNS else values
    ).astype("<i8")
    byte_planes = encoded.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(4) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_array(payload: bytes, name: str) -> np.ndarray:
    count = int.from_bytes(payload[:4])
    byte_planes = np.frombuffer(
        pa.decompress(payload[4:], 8 * count, "zstd", asbytes=True), np.uint8
    )
    encoded = np.frombuffer(byte_planes.reshape(8, count).T.tobytes(), "<i8")
    return np.cumsum(encoded) if name in _DELTA_ENCODED_COLUMNS else encoded


def _pack_messages(
    routes: pa.Table, **columns: tuple[np.ndarray, np.ndarray]
) -> pa.Table:
    """Pack each column's (row indices, values) into one compressed array per route, omitting routes with no values."""
    nonempty_rows = np.flatnonzero(
        sum(np.bincount(rows, minlength=len(routes)) for rows, _ in columns.values())
    )
    parcels = routes.select(["host", "group", "bucket"]).take(nonempty_rows)
    for name, (rows, values) in columns.items():
        values_by_row = np.split(
            values[rows.argsort(kind="stable")],
            np.cumsum(np.bincount(rows, minlength=len(routes))),
        )
        parcels = parcels.append_column(
            name,
            pa.array(
                [_compress_array(values_by_row[row], name) for row in nonempty_rows],
                pa.binary(),
            ),
        )
    return parcels


def _unpack_messages(parcels: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Decompress and flatten a column of arrays into (row indices, values)."""
    arrays = [
        _decompress_array(payload, name) for payload in parcels[name].to_pylist()
    ] or [np.zeros(0, np.int64)]
    return np.repeat(np.arange(len(arrays)), list(map(len, arrays))), np.concatenate(
        arrays
    )


def _route_to_buckets(
    group_rows: pa.Table, **columns: tuple[np.ndarray, np.ndarray]
) -> pa.Table:
    """Build a group's messages from each column's (hashes, values), bucketing each value by its paired hash."""
    num_buckets = -(-group_rows["groups"][0].as_py() // GROUPS_PER_BUCKET)
    sender = {
        name: pa.repeat(group_rows[name][0], num_buckets) for name in ("host", "group")
    }
    bucketed = {
        name: ((hashes >> 32) % num_buckets, values)
        for name, (hashes, values) in columns.items()
    }
    return _pack_messages(
        pa.table(sender | {"bucket": np.arange(num_buckets)}), **bucketed
    )


def _find_shared_hashes(parcels: pa.Table) -> pa.Table:
    """Return each group's minimizers that occur more than once, and its content hashes also in an earlier group."""
    parcels = parcels.sort_by("group")
    (minimizer_rows, minimizers), (content_rows, content_hashes) = _unpack_messages(
        parcels, "marks"
    ), _unpack_messages(parcels, "contents")
    sorted_minimizers = np.sort(minimizers)
    is_shared = _is_in(
        minimizers,
        sorted_minimizers[1:][sorted_minimizers[1:] == sorted_minimizers[:-1]],
    )
    duplicate_indices = np.delete(
        np.arange(len(content_hashes)), np.unique(content_hashes, return_index=True)[1]
    )
    return _pack_messages(
        parcels,
        marks=(minimizer_rows[is_shared], minimizers[is_shared]),
        contents=(content_rows[duplicate_indices], content_hashes[duplicate_indices]),
    )


def _sum_page_counts(parcels: pa.Table) -> pa.Table:
    """Sum page counts by key, returning to each group only the totals that exceed both its local count and 1."""
    (rows, keys), (_, ranks), (_, page_counts) = (
        _unpack_messages(parcels, name) for name in ("keys", "ranks", "pages")
    )
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, page_counts).astype(np.int64)[key_indices]
    exceeds_local = totals > np.maximum(page_counts, 1)
    return _pack_messages(
        parcels,
        ranks=(rows[exceeds_local], ranks[exceeds_local]),
        pages=(rows[exceeds_local], totals[exceeds_local]),
    )


def group_by_host_part(
    df: DataFrame, part_column: str, num_partitions: int
) -> GroupedData:
    """Repartition and group rows by ``host`` and ``part_column``, which is ``group`` or ``bucket``."""
    return (
        df.toDF(*df.columns)
        .repartition(num_partitions, "host", part_column)
        .groupBy("host", part_column)
    )


def compute_host_counts(
    grouped_pages: DataFrame,
    build_prefixes: Callable[[pa.Table], Prefixes],
    num_partitions: int,
) -> DataFrame:
    """Compute each group's ``HostCounts`` messages from pages with ``host``, ``group`` and the host's ``groups`` count."""

    def get_prefixes(group_rows: pa.Table) -> Prefixes:
        return (
            build_prefixes(group_rows)
            if group_rows["groups"][0].as_py() > 1
            else Prefixes(*np.zeros((4, 0), np.int64))
        )

    def emit_hashes(group_rows: pa.Table) -> pa.Table:
        prefixes = get_prefixes(group_rows)
        # Truncating minimizers to 32 bits is safe: a collision only causes a prefix to be counted unnecessarily.
        minimizers = pc.unique(prefixes.marks).to_numpy()
        minimizers = minimizers[minimizers.astype(np.int32).argsort()]
        return _route_to_buckets(
            group_rows,
            marks=(minimizers, minimizers.astype(np.int32)),
            contents=(prefixes.contents, prefixes.contents),
        )

    def count_shared_prefixes(
        group_rows: pa.Table, shared_hashes: pa.Table
    ) -> pa.Table:
        prefixes = get_prefixes(group_rows)
        is_counted = ~_is_in(
            prefixes.contents, _unpack_messages(shared_hashes, "contents")[1]
        )
        is_shared = _is_in(
            prefixes.marks.astype(np.int32), _unpack_messages(shared_hashes, "marks")[1]
        )
        keys, key_indices = np.unique(prefixes.keys[is_shared], return_inverse=True)
        key_indices, page_indices = np.divmod(
            np.unique(key_indices * len(group_rows) + prefixes.pages[is_shared]),
            len(group_rows),
        )
        page_counts = np.append(
            np.bincount(key_indices[is_counted[page_indices]], minlength=len(keys)),
            is_counted.sum(),
        )
        keys, ranks = np.append(keys, _EMPTY_PREFIX), np.append(
            np.sort(prefixes.keys).searchsorted(keys), _NO_RANK
        )
        return _route_to_buckets(
            group_rows,
            keys=(keys, keys),
            ranks=(keys, ranks),
            pages=(keys, page_counts),
        )

    group_hashes = group_by_host_part(
        grouped_pages, "group", num_partitions
    ).applyInArrow(emit_hashes, _MINIMIZERS_SCHEMA)
    shared_hashes = group_by_host_part(
        group_hashes, "bucket", num_partitions
    ).applyInArrow(_find_shared_hashes, _MINIMIZERS_SCHEMA)
    partial_counts = (
        group_by_host_part(grouped_pages, "group", num_partitions)
        .cogroup(group_by_host_part(shared_hashes, "group", num_partitions))
        .applyInArrow(count_shared_prefixes, _COUNTS_SCHEMA)
    )
    return group_by_host_part(partial_counts, "bucket", num_partitions).applyInArrow(
        _sum_page_counts, _SUMS_SCHEMA
    )
