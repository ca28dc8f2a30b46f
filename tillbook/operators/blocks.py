"""Range-partition rows into similarly sized blocks, so a window can run on each independently."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillbook.functions.barrier import optimization_barrier
from tillbook.functions.ordering import Order, key_name, sort_struct
from tillbook.session import shuffle_partitions

BLOCK_COLUMN = "_block"

BOUNDARIES_PER_TASK = 4
MAX_BOUNDARIES = 16_384
SAMPLES_PER_BOUNDARY = 16

# Each range between two boundaries has up to three blocks, in this order. A block id stores this
# position in its two lowest bits and the number of preceding boundaries in the higher bits.
_AT_LOWER_CUT, _BETWEEN_CUTS, _AT_UPPER_CUT = range(3)


@dataclass(frozen=True)
class Blocks:
    """Assigns block ids to consecutive ranges of the sort order (``lead``, ``rest``).

    Rows with the same ``lead`` key form a run, such as one customer's lines or customers with equal
    totals. Boundaries use the full sort key, so a long run can span several blocks. The part of a
    run adjacent to a boundary gets its own block; all other blocks contain only complete runs.

    Boundaries come from a bounded sample and are embedded as literals. A row's block therefore
    depends only on that row and is deterministic across task retries. Poorly chosen boundaries
    cause skew but never affect correctness.
    """

    key: Column
    key_type: StructType
    json_cuts: list[str]

    @classmethod
    def sample(cls, df: DataFrame, lead: Order, rest: Order) -> "Blocks":
        """Sample boundaries that divide ``df`` evenly, a few per shuffle partition."""
        return cls.sample_each(df, [(lead, rest)])[0]

    @classmethod
    def sample_each(
        cls,
        df: DataFrame,
        orders: Sequence[tuple[Order, Order]],
        num_rows: int | None = None,
    ) -> list["Blocks"]:
        """Run ``sample`` for several sort orders in one pass. ``num_rows`` may be an estimate."""
        num_boundaries = min(
            BOUNDARIES_PER_TASK * shuffle_partitions(df.sparkSession), MAX_BOUNDARIES
        )
        num_rows = df.count() if num_rows is None else num_rows
        fraction = min(1.0, num_boundaries * SAMPLES_PER_BOUNDARY / max(num_rows, 1))
        columns = dict.fromkeys(
            key_name(key) for lead, rest in orders for key in [*lead, *rest]
        )
        keys = [
            F.struct(sort_struct(*lead).alias("lead"), sort_struct(*rest).alias("rest"))
            for lead, rest in orders
        ]
        aliased_keys = [key.alias(f"key_{index}") for index, key in enumerate(keys)]
        sampled = df.select(*columns).sample(fraction, seed=0).select(aliased_keys)
        is_boundary = f"(key, index) -> (index + 1) % {SAMPLES_PER_BOUNDARY} = 0"
        boundary_exprs = [
            f"transform(filter(sort_array(collect_list({name})), {is_boundary}), cut -> to_json(cut))"
            for name in sampled.columns
        ]
        key_types = [column.dataType.toNullable() for column in sampled.schema]
        return list(
            map(cls, keys, key_types, sampled.selectExpr(boundary_exprs).first())
        )

    def assign(self, df: DataFrame, output_col: str = BLOCK_COLUMN) -> DataFrame:
        """Add each row's block id, found by binary search over the boundaries.

        Each step is a separate projection so that it stays eligible for codegen. A step determines
        one bit of the number of preceding boundaries and embeds only those needed for that bit.
        """
        key, range_idx = F.col("_key"), F.col("_passed")
        df = df.withColumns({"_key": self.key.cast(self.key_type), "_passed": F.lit(0)})
        for bit in reversed(range(len(self.json_cuts).bit_length())):
            pivots = self._literal(self.json_cuts[2**bit - 1 :: 2 ** (bit + 1)])
            bit_value = F.when(F.get(pivots, range_idx) <= key, 1).otherwise(0)
            df = df.withColumn(
                "_passed", F.shiftleft(range_idx, 1).bitwiseOR(bit_value)
            )
        lead_keys = self._leads()
        side = (
            F.when(F.get(lead_keys, range_idx - 1) == key["lead"], _AT_LOWER_CUT)
            .when(F.get(lead_keys, range_idx) == key["lead"], _AT_UPPER_CUT)
            .otherwise(_BETWEEN_CUTS)
        )
        block_id = optimization_barrier(F.shiftleft(range_idx, 2).bitwiseOR(side))
        return df.withColumn(output_col, block_id).drop("_key", "_passed")

    def split_run(self) -> Column:
        """Derive a split run's ``lead`` key from ``BLOCK_COLUMN``; null for blocks of whole runs."""
        range_idx = F.shiftright(BLOCK_COLUMN, 2)
        side = F.col(BLOCK_COLUMN) % 4
        index = F.when(side == _AT_LOWER_CUT, range_idx - 1).when(
            side == _AT_UPPER_CUT, range_idx
        )
        return F.get(self._leads(), index)

    def _literal(self, json_boundaries: list[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(json_boundaries)}]"), ArrayType(self.key_type)
        )

    def _leads(self) -> Column:
        return self._literal(self.json_cuts)["lead"]
