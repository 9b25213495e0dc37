"""Insertion order and generated ids.

DataFrames are unordered, so every record and change stores its ordering key in a ``seq`` column.
Operators accept any orderable ``seq`` that is unique within a collection. Persisted collections use
``struct<load, no, pos>``: the load that ingested the row, its sequence number in that load's feed,
and its position within its call.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQ_TYPE = "struct<load: int, no: bigint, pos: int>"
IMPORT_LOAD = 0
MIN_ROW_NUMBER = -(2**62)


def make_seq(load: int | str, row_number_col: str, position_col: str = "0") -> Column:
    """Build the ``seq`` struct from a load number and the row number and position column names."""
    return F.expr(
        f"named_struct('load', {load}, 'no', bigint({row_number_col}), 'pos', int({position_col}))"
    )


def with_import_seq(records: DataFrame) -> DataFrame:
    """Convert a numeric ``seq`` to a struct that sorts before the rows of every regular load."""
    return records.withColumn("seq", make_seq(IMPORT_LOAD, "seq"))


def feed_sequence_number() -> Column:
    """Return the number of the document or change that wrote a record, or null if imported."""
    return F.expr(f"IF(seq.load = {IMPORT_LOAD}, NULL, seq.no)")


@dataclass(frozen=True)
class Load:
    """A batch or streaming job that writes to a store. Later loads have higher numbers.

    A named load can resume after other loads have written. ``earlier`` holds the load number and
    high-water mark (highest committed row number) of each previous run. Replayed or late rows at or
    below a mark keep that run's load number; only rows above every mark are ordered as new.
    """

    name: str | None
    number: int
    id_seed: str
    earlier: Sequence[Sequence[int]] = ()

    @property
    def first_number(self) -> int:
        """The lowest load number that can be assigned to a row of this load."""
        return self.earlier[0][0] if self.earlier else self.number

    def seq(self, row_number_col: str, position_col: str = "0") -> Column:
        """Build the ``seq`` column for rows of this load."""
        cases = "".join(
            f"WHEN {row_number_col} <= {high_water_mark}L THEN {load_number} "
            for load_number, high_water_mark in self.earlier
        )
        return make_seq(
            f"CASE {cases}ELSE {self.number} END" if cases else self.number,
            row_number_col,
            position_col,
        )

    def fresh_id(self, row_number_col: str, position_col: str) -> Column:
        """Generate a deterministic UUID for a row that has no id.

        The UUID is a hash of the load's seed, the row number and the position, so task retries,
        redelivered rows and restarted loads all produce the same id.
        """
        digest = F.sha2(
            F.concat_ws("/", F.lit(self.id_seed), row_number_col, position_col), 256
        )
        return F.regexp_replace(
            digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
        )
