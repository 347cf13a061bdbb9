"""Binary packing for shuffling billions of records of a few bytes each.

Stored as a Spark row, such a record takes several times its own size. To avoid that overhead, all records with the
same ``sender`` and ``address`` are packed into a single row (a parcel) with one binary column per field. Spark groups
the parcels by ``address``, the shuffle key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from contractflow.llm.arrays import get_string_buffers, differs_from_previous


def parcel_schema(*fields: str) -> str:
    return ", ".join(
        ["address long", "sender long", *(f"{name} binary" for name in fields)]
    )


def argsort_by_address(addresses: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by address, which is the order they are packed in."""
    # Downcast first, since NumPy uses radix sort for the narrowest integer types.
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array with one element per slice of ``values`` between consecutive ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, offsets, pa.py_buffer(values.view(np.uint8))],
    )


def pack(addresses: np.ndarray, sender: int, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack columnar records into one parcel per address. Addresses must be non-negative."""
    order = argsort_by_address(addresses)
    addresses = addresses[order]
    starts = np.flatnonzero(differs_from_previous(addresses))
    bounds = np.append(starts, len(order))
    header = {
        "address": addresses[starts].astype(np.int64),
        "sender": np.full(len(starts), sender, np.int64),
    }
    return pa.record_batch(
        header
        | {
            name: as_binary(values.take(order), bounds)
            for name, values in fields.items()
        }
    )


def unpack(parcels: pa.Table, field: str, dtype: np.dtype | type | str) -> np.ndarray:
    """Unpack one field from all parcels into a flat array."""
    buffers = [
        get_string_buffers(chunk)[0] for chunk in parcels[field].chunks if len(chunk)
    ]
    return np.concatenate([np.empty(0, np.uint8), *buffers]).view(dtype)


def record_counts(
    parcels: pa.Table, field: str, dtype: np.dtype | type | str
) -> np.ndarray:
    """Return the number of records in each parcel, derived from the byte length of one field."""
    return pc.binary_length(parcels[field]).to_numpy() // np.dtype(dtype).itemsize
