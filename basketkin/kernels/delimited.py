"""Parse delimited integer fields from text files that each have a header row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc


def parse_files(
    batches: Iterable[pa.RecordBatch],
    column_names: Sequence[str],
    delimiter: str,
    pattern: str,
) -> Iterator[pa.RecordBatch]:
    """Parse the leading fields from (`file`, `opens_file`, `line`) rows given in read order.

    `opens_file` flags every row of a file's first split, whose first row is skipped as the header.
    Raises ValueError if any other line does not match `pattern` or a parsed value overflows int64.
    """
    previous_split = None
    for batch in filter(len, batches):
        files = batch["file"]
        in_first_split = batch["opens_file"]
        split_changed = pc.or_(
            pc.not_equal(files[1:], files[:-1]),
            pc.xor(in_first_split[1:], in_first_split[:-1]),
        )
        starts = pc.indices_nonzero(split_changed).to_numpy() + 1
        for start, end in pairwise([0, *starts.tolist(), len(batch)]):
            split = file, is_first_split = (
                files[start].as_py(),
                in_first_split[start].as_py(),
            )
            lines = batch["line"][
                start + (is_first_split and split != previous_split) : end
            ]
            previous_split = split
            try:
                yield pa.record_batch(
                    _parse_integer_fields(lines, len(column_names), delimiter, pattern),
                    column_names,
                )
            except ValueError as error:
                raise ValueError(f"Bad or empty field in {file}") from error


def _parse_integer_fields(
    lines: pa.Array, num_fields: int, delimiter: str, pattern: str
) -> list[pa.Array]:
    if pc.match_substring_regex(lines, pattern).false_count:
        raise ValueError(f"A line does not start with {num_fields} integers.")
    fields = pc.split_pattern(lines, delimiter, max_splits=num_fields)
    return [
        pc.ascii_trim(pc.list_element(fields, i), " +").cast(pa.int64())
        for i in range(num_fields)
    ]
