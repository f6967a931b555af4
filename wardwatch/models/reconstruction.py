"""Unsupervised anomaly detection that flags the events with the highest PCA reconstruction error.

Each event has four calendar features plus one-hot encoded categories. PCA is the linear autoencoder that minimises
squared error. It only needs the feature covariance, which Spark aggregates in one pass instead of a hundred epochs.
An event has at most seven non-zero features, and only those are processed.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.evaluation.metrics import classification_report, filter_labelled
from wardwatch.evaluation.thresholds import ALARM_QUANTILE
from wardwatch.features.splits import SEED, select_split, with_split
from wardwatch.models.inputs import build_vocabularies
from wardwatch.operators.counting import drop_null_rows
from wardwatch.operators.quantiles import exact_quantile
from wardwatch.schema import CATEGORY_COLUMNS
from wardwatch.session import materialize
from wardwatch.sources.outputs import CommitStore

log = logging.getLogger(__name__)

# Offsetting the year by 2000 keeps sums of squares small without changing the standardised values.
CALENDAR_INPUTS = (
    "hour(event_time)",
    "day(event_time)",
    "month(event_time)",
    "year(event_time) - 2000",
)

# The moment matrix and a basis of ``KRYLOV_STEPS`` blocks must fit on the driver; exceeding these limits is an error.
MAX_INPUTS = 50_000
MAX_PRODUCTS = 4_000_000
KRYLOV_STEPS = 12


def _input_columns() -> list[Column]:
    return [*map(F.expr, CALENDAR_INPUTS), *map(F.col, CATEGORY_COLUMNS)]


def _make_sparse_encoder(vocabulary: dict[str, list[str]]) -> Callable:
    """Return a function that encodes each input column of a batch as per-row feature indices and values."""
    num_numeric = len(CALENDAR_INPUTS)
    offsets = list(accumulate(map(len, vocabulary.values()), initial=num_numeric))

    def encode(columns: list[pa.Array]) -> list[tuple[np.ndarray, np.ndarray]]:
        encoded = [
            (np.full(len(column), i), column.to_numpy())
            for i, column in enumerate(columns[:num_numeric])
        ]
        for offset, values, column in zip(
            offsets, vocabulary.values(), columns[num_numeric:]
        ):
            index = (
                pc.index_in(column, pa.array(values, column.type))
                .fill_null(-1)
                .to_numpy()
            )
            encoded.append((offset + index.astype(np.int64), index >= 0))
        return [(indices, values.astype(float)) for indices, values in encoded]

    return encode


def _compute_moments(
    train_df: DataFrame, vocabulary: dict[str, list[str]], dim: int
) -> tuple[np.ndarray, ...]:
    """Return the non-zero sums of pairwise feature products in COO format. Feature ``dim`` is a constant 1."""
    encode = _make_sparse_encoder(vocabulary)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [
                *encode(batch.columns),
                (np.full(len(batch), dim), np.ones(len(batch))),
            ]
            for (row, left), (column, right) in combinations_with_replacement(
                features, 2
            ):
                products = pa.table(
                    {"cell": row * (dim + 1) + column, "total": left * right}
                )
                yield from products.group_by("cell", use_threads=False).aggregate(
                    [("total", "sum")]
                ).to_batches()

    partial_sums = train_df.select(*_input_columns()).mapInArrow(
        sum_products, "cell bigint, total_sum double"
    )
    sums = materialize(
        partial_sums.groupBy("cell")
        .agg(F.sum("total_sum").alias("total"))
        .filter("total <> 0")
    )
    if dim > MAX_INPUTS or sums.count() > MAX_PRODUCTS:
        raise ValueError(
            "The categories have too many values, or pairs of values, to be compressed."
        )
    cells, totals = (
        column.to_numpy() for column in sums.toArrow().sort_by("cell").columns
    )
    rows, columns = np.divmod(cells, dim + 1)
    off_diag = rows != columns
    return (
        np.append(rows, columns[off_diag]),
        np.append(columns, rows[off_diag]),
        np.append(totals, totals[off_diag]),
    )


def _compute_top_eigenvectors(
    matvec: Callable[[np.ndarray], np.ndarray], dim: int, k: int
) -> np.ndarray:
    """Compute the top ``k`` eigenvectors of a symmetric matrix using only matrix-vector products.

    Uses block Krylov iteration (Musco and Musco 2015, "Randomized Block Krylov Methods"). When ``dim`` is at most
    ``KRYLOV_STEPS * k``, the basis spans the whole space and the result is exact.
    """
    rng = np.random.default_rng(SEED)
    basis = products = np.empty((dim, 0))
    block = np.zeros((dim, k))
    while (remaining := min(dim, KRYLOV_STEPS * k) - basis.shape[1]) > 0:
        block = (block + 1e-9 * rng.normal(size=block.shape))[:, :remaining]
        for _ in range(2):
            block = np.linalg.qr(block - basis @ (basis.T @ block)).Q
        basis, block = np.hstack([basis, block]), np.column_stack(
            [matvec(vector) for vector in block.T]
        )
        products = np.hstack([products, block])
    return basis @ np.linalg.eigh(basis.T @ products).eigenvectors[:, -k:]


@dataclass(frozen=True)
class Compression:
    """A fitted PCA model: the category vocabulary and each feature's mean, scale and component weights."""

    vocabulary: dict[str, list[str]]
    mean: list[float]
    scale: list[float]
    components: list[list[float]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, vocabulary: dict[str, list[str]], k: int
    ) -> "Compression":
        """Standardise the features and fit ``k`` principal components. Constant features are centred but not scaled."""
        dim = len(CALENDAR_INPUTS) + sum(map(len, vocabulary.values()))
        rows, columns, totals = _compute_moments(train_df, vocabulary, dim)

        def weighted_row_sums(weights: np.ndarray) -> np.ndarray:
            return np.bincount(rows, totals * weights, dim + 1)

        *sums, count = weighted_row_sums(columns == dim)
        if not count:
            raise ValueError("There are no usable rows to train on.")
        mean = np.array(sums) / count
        dof = max(count - 1, 1)
        variance = (weighted_row_sums(columns == rows)[:-1] - sums * mean) / dof
        scale = np.sqrt(np.where(variance > 0, variance, 1))

        def correlation_matvec(vector: np.ndarray) -> np.ndarray:
            unscaled = np.append(vector / scale, 0)
            return (
                (
                    weighted_row_sums(unscaled[columns])[:-1]
                    - count * mean * (mean @ unscaled[:-1])
                )
                / dof
                / scale
            )

        return cls(
            vocabulary,
            mean.tolist(),
            scale.tolist(),
            _compute_top_eigenvectors(correlation_matvec, dim, k).tolist(),
        )

    def rebuild_error(self) -> Column:
        """Return the mean squared reconstruction error of each event's standardised features.

        The components are orthonormal, so the error follows from the squared norm lost in projection, with no need to
        reconstruct the features.
        """
        encode = _make_sparse_encoder(self.vocabulary)
        mean = np.array(self.mean)
        scale = np.array(self.scale)
        loadings = np.array(self.components) / scale[:, None]
        zero_vector_terms = -mean @ loadings, np.sum((mean / scale) ** 2)

        @F.arrow_udf("double")
        def compute_error(*columns: pa.Array) -> pa.Array:
            projection, squared_norm = zero_vector_terms
            for indices, values in encode(columns):
                projection = projection + values[:, None] * loadings[indices]
                squared_norm = (
                    squared_norm
                    + values * (values - 2 * mean[indices]) / scale[indices] ** 2
                )
            return pa.array(
                np.maximum(squared_norm - np.sum(projection**2, axis=1), 0) / mean.size
            )

        return compute_error(*_input_columns())


def _apply_threshold(errors: DataFrame, threshold: float | None) -> DataFrame:
    threshold_col = F.lit(threshold).cast("double")
    prediction = F.when(F.col("rebuild_error") > threshold_col, 1).otherwise(0)
    return errors.withColumns({"threshold": threshold_col, "prediction": prediction})


def train_reconstruction_model(
    history: DataFrame,
    model_path: str,
    k: int = 32,
    alarm_quantile: float = ALARM_QUANTILE,
) -> dict:
    """Fit ``k`` components on 80% of the events and save the model with its alarm threshold.

    The threshold is the ``alarm_quantile`` of the held-out errors. Returns the threshold and the test metrics; labels
    are used only for those metrics.
    """
    events = with_split(drop_null_rows(history, "event_time"))
    model = Compression.fit(
        select_split(events, "train"), build_vocabularies(events, CATEGORY_COLUMNS), k
    )
    errors = select_split(events, "test").withColumn(
        "rebuild_error", model.rebuild_error()
    )
    test_df = materialize(
        errors.select("row_no", "split_name", "is_anomaly", "rebuild_error")
    )
    quantile_df = exact_quantile(
        test_df, "split_name", "rebuild_error", alarm_quantile, "row_no"
    )
    threshold = quantile_df.agg(F.max("quantile")).first()[0]
    report = {"threshold": threshold} | classification_report(
        filter_labelled(_apply_threshold(test_df, threshold))
    ).first().asDict()
    CommitStore(history.sparkSession, model_path).record(model=asdict(model), **report)
    log.info("Saved a model to %s: %s", model_path, report)
    return report


def flag_unusual_events(events: DataFrame, model_path: str) -> DataFrame:
    """Add ``rebuild_error``, ``threshold`` and ``prediction`` from the latest model, dropping null event times."""
    store = CommitStore(events.sparkSession, model_path)
    metadata = store.notes(store.last_number())
    error = Compression(**metadata["model"]).rebuild_error()
    return _apply_threshold(
        drop_null_rows(events, "event_time").withColumn("rebuild_error", error),
        metadata["threshold"],
    )
