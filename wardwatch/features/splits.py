"""Deterministic splits and samples of the event history. Row assignment depends only on ``row_no`` and the seed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions import draws
from wardwatch.sources.outputs import OutputTable

TWO_WAY_FRACTIONS = {"train": 0.8, "test": 0.2}
THREE_WAY_FRACTIONS = {"train": 0.75, "validation": 0.15, "test": 0.10}
SEED = 42
THREE_WAY_SEED = 530


def with_split(
    history: DataFrame,
    fractions: Mapping[str, float] = TWO_WAY_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split_name`` column that assigns each row to a split according to ``fractions``."""
    return history.withColumn("split_name", draws.split_name("row_no", fractions, seed))


def select_split(split_df: DataFrame, name: str) -> DataFrame:
    """Filter the output of :func:`with_split` to the named split."""
    return split_df.filter(F.col("split_name") == name)


def write_splits(
    history: DataFrame,
    output_path: str,
    fractions: Mapping[str, float] = THREE_WAY_FRACTIONS,
    seed: int = THREE_WAY_SEED,
) -> DataFrame:
    """Write all columns, partitioned by ``split_name``, in a single pass and return the written table."""
    output = OutputTable(history.sparkSession, output_path, partition_by=["split_name"])
    output.replace(with_split(history, fractions, seed))
    return output.read()


def draw_nested_samples(
    history: DataFrame, percentages: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Draw one sample per ``sample_percent`` in a single pass. Each sample is a subset of every larger one."""
    candidates = history.select(
        F.explode(F.lit(list(percentages))).alias("sample_percent"), "*"
    )
    return candidates.filter(
        draws.uniform("row_no", seed, "sample") < F.col("sample_percent") / 100
    )
