"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK_SIZE = 256


def empty_if_null(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of the integer array ``values`` with ``combine``, including the initial 0.

    Appending copies the array, so long arrays are scanned in chunks to keep the cost near linear.
    """

    def scan(
        items: Column, initial: Column, func: Callable[[Column, Column], Column]
    ) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, func(F.element_at(acc, -1), x)),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.array_size(items) + 1, F.lit(_SCAN_CHUNK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE)
        )

    def fold_chunk(initial: Column, chunk: Column) -> Column:
        return F.aggregate(chunk, initial, lambda acc, x: combine(acc, x))

    def scan_chunk(chunk: Column, initial: Column) -> Column:
        return F.slice(scan(chunk, initial, combine), 2, _SCAN_CHUNK_SIZE)

    def scan_chunks(chunks: Column) -> Column:
        initial_values = F.slice(
            scan(chunks, F.lit(0), fold_chunk), 1, F.array_size(chunks)
        )
        return F.flatten(F.zip_with(chunks, initial_values, scan_chunk))

    return F.concat(F.array(F.lit(0)), let(let(values, split_into_chunks), scan_chunks))
