"""Small helpers that the operators on text corpora share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.workspace import ensure_checkpoint_dir


def settled(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder.

    For narrow tables that several later steps read.  A lost executor then costs no
    recomputation, and steps that sample or count see the same rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_rest(docs: DataFrame, used: Iterable[str], made: Iterable[str]) -> tuple[DataFrame, list[str]]:
    """The ``used`` columns, and all others inside one struct column ``rest``.

    An operator that must return the columns it doesn't use carries them this way, so
    that their names can't clash with its own.  Columns that have the name of a result
    column (``made``) are left out.  Also returns the names inside ``rest``.
    """
    used = list(used)
    taken = {c.lower() for c in [*used, *made]}
    rest = [c for c in docs.columns if c.lower() not in taken]
    packed = F.struct(*[docs[f"`{c}`"] for c in rest]) if rest else F.struct(F.lit(0).alias("none"))
    return docs.select(*used, packed.alias("rest")), rest


def unpacked(rest: list[str]) -> list:
    """Column expressions that bring back what :func:`with_rest` put away."""
    return [F.col(f"rest.`{c}`") for c in rest]


def with_columns(schema: StructType, more: str) -> StructType:
    """A schema with further columns, given as ``name type, ...``."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


#: Nodes from here on stand for contents that no row with an id has.
UNNAMED = 1 << 62


def node_of(least_id: Column, content: Column) -> Column:
    """A number for each distinct content: the smallest id that has it, or one made of the content."""
    return F.coalesce(least_id, F.shiftrightunsigned(F.xxhash64(content), 2).bitwiseOR(F.lit(UNNAMED)))


def id_of(node: Column) -> Column:
    """The id that a node has its number from; null where there is none."""
    return F.when(node < UNNAMED, node)
