"""Sequence classifier: a stacked GRU (Cho et al. 2014) over ten-day windows of scaled features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from dawncast.functions.direction import direction_label, predicts_rise
from dawncast.functions.numeric import sigmoid
from dawncast.functions.windows import last_values, date_window
from dawncast.market import FEATURES, SERIES_DAY_KEY
from dawncast.models import InvalidModelError

WINDOW_ROWS = 10

# Windows scored per chunk, sized so that the gate activations fit in the CPU cache.
_WINDOWS_PER_CHUNK = 256


class Layer(NamedTuple):
    """Weights of one GRU layer. Each array stacks three blocks: reset gate, update gate and candidate state."""

    w_input: np.ndarray
    w_state: np.ndarray
    b_input: np.ndarray
    b_state: np.ndarray


class Gates(NamedTuple):
    """Activations of one GRU layer at one time step, with one column per window."""

    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the sigmoid via ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def run_layer(layer: Layer, steps: Sequence[np.ndarray]) -> list[Gates]:
    """Run one layer's forward pass over ``steps``, starting from a zero hidden state."""
    size = layer.w_state.shape[1]
    state = np.zeros((size, steps[0].shape[1]))
    activations = []
    for step in steps:
        input_proj = layer.w_input @ step + layer.b_input[:, None]
        state_proj = layer.w_state @ state + layer.b_state[:, None]
        reset, update = logistic(
            input_proj[: 2 * size] + state_proj[: 2 * size]
        ).reshape(2, size, -1)
        candidate = np.tanh(input_proj[2 * size :] + reset * state_proj[2 * size :])
        state = candidate + update * (state - candidate)
        activations.append(
            Gates(reset, update, state_proj[2 * size :], candidate, state)
        )
    return activations


@dataclass(frozen=True)
class SequenceModel:
    """A stored GRU model: input scalers as (feature, center, spread), layers and output weights."""

    inputs: Sequence[tuple[str, float, float]]
    layers: Sequence[Layer]
    out_weights: np.ndarray
    out_bias: float

    @classmethod
    def from_row(cls, row: Row) -> "SequenceModel":
        """Parse and validate a stored row, raising :class:`InvalidModelError` for unknown inputs or invalid shapes."""
        try:
            inputs = [
                (scaler.feature, float(scaler.center), float(scaler.spread))
                for scaler in row.inputs
            ]
            layers = [
                Layer(*(np.array(layer[field], float) for field in Layer._fields))
                for layer in row.layers
            ]
            model = cls(
                inputs, layers, np.array(row.out_weights, float), float(row.out_bias)
            )
        except (AttributeError, TypeError, ValueError) as error:
            raise InvalidModelError(
                f"Sequence model {row.model_id} has missing or ragged values."
            ) from error
        if message := model._problem():
            raise InvalidModelError(f"Sequence model {row.model_id} {message}.")
        return model

    def _problem(self) -> str | None:
        if unknown := [
            str(feature) for feature, _, _ in self.inputs if feature not in FEATURES
        ]:
            return f"has inputs that are no features: {', '.join(unknown)}"
        if not self.inputs or not self.layers:
            return "has no inputs or no layers"
        input_dim = len(self.inputs)
        for layer_num, layer in enumerate(self.layers, start=1):
            size = layer.b_state.size // 3
            if [param.shape for param in layer] != [
                (3 * size, input_dim),
                (3 * size, size),
                (3 * size,),
                (3 * size,),
            ]:
                return f"has mismatched sizes in layer {layer_num}"
            input_dim = size
        if self.out_weights.shape != (input_dim,):
            return "has mismatched output weights"
        scalers = [value for _, *scaler in self.inputs for value in scaler]
        return (
            None
            if np.isfinite([*self.weights(), *scalers]).all()
            else "has values that are not finite"
        )

    def weights(self) -> np.ndarray:
        """Return all trainable parameters as a flat vector."""
        params = [param.ravel() for layer in self.layers for param in layer]
        return np.concatenate([*params, self.out_weights, [self.out_bias]])

    def with_weights(self, vector: np.ndarray) -> "SequenceModel":
        """Return a copy of the model with parameters from ``vector``, ordered as in :meth:`weights`."""
        segments = iter(
            np.split(
                vector[:-1],
                np.cumsum([param.size for layer in self.layers for param in layer]),
            )
        )
        layers = [
            Layer(*(next(segments).reshape(param.shape) for param in layer))
            for layer in self.layers
        ]
        return SequenceModel(self.inputs, layers, next(segments), float(vector[-1]))

    def to_record(self, model_id: int) -> dict:
        """Serialize the model as a record for the model table."""
        return {
            "model_id": model_id,
            "inputs": list(self.inputs),
            "layers": [
                {name: param.tolist() for name, param in layer._asdict().items()}
                for layer in self.layers
            ],
            "out_weights": self.out_weights.tolist(),
            "out_bias": self.out_bias,
        }

    def steps_of(self, windows: pa.ListArray) -> np.ndarray:
        """Convert an Arrow column of windows to an array of shape (steps, inputs, windows)."""
        values = (
            windows.flatten()
            .flatten()
            .to_numpy()
            .reshape(len(windows), WINDOW_ROWS, len(self.inputs))
        )
        return np.ascontiguousarray(values.transpose(1, 2, 0), float)

    def log_odds(self, steps: np.ndarray) -> np.ndarray:
        """Return the log-odds of a price rise after each window."""
        for layer in self.layers:
            steps = [gates.state for gates in run_layer(layer, steps)]
        return self.out_weights @ steps[-1] + self.out_bias


def load_latest_model(models: DataFrame) -> SequenceModel | None:
    """Load and validate the model with the highest ``model_id``, or return None if the table is empty."""
    latest_row = models.orderBy(desc("model_id")).first()
    return None if latest_row is None else SequenceModel.from_row(latest_row)


def _scaled_step(model: SequenceModel | None) -> Column:
    inputs = model.inputs if model else []
    scaled = (
        (col(feature) - center) / (spread or 1.0) for feature, center, spread in inputs
    )
    return array(*scaled).cast("array<float>")


def sequence_windows(
    df: DataFrame, model: SequenceModel | None, *keep_cols: str
) -> DataFrame:
    """Build every complete trailing window of ten scaled steps per series. Return no rows if ``model`` is None."""
    series_window = date_window("series_id")
    windows_df = df.withColumn("_step", _scaled_step(model)).select(
        *SERIES_DAY_KEY,
        lag("trade_date", WINDOW_ROWS - 1).over(series_window).alias("first_date"),
        last_values("_step", series_window, WINDOW_ROWS).alias("window_values"),
        *keep_cols,
    )
    return windows_df.filter(isnotnull("first_date") & lit(model is not None))


def with_last_steps(df: DataFrame, model: SequenceModel | None) -> DataFrame:
    """Add the scaled ``step`` to the last ten rows of each series, for :func:`last_window` to aggregate."""
    is_recent = lead("trade_date", WINDOW_ROWS).over(date_window("series_id")).isNull()
    step = struct("trade_date", _scaled_step(model).alias("values"))
    return df.withColumn("step", when(is_recent & lit(model is not None), step))


def last_window() -> Column:
    """Aggregate a series' latest steps into ``window_values``, or null if it has fewer than ten."""
    return when(
        count("step") == WINDOW_ROWS, sort_array(collect_list("step"))["values"]
    ).alias("window_values")


def score_windows(windows_df: DataFrame, model: SequenceModel | None) -> DataFrame:
    """Replace each window with the model's ``gru_prob`` and ``gru_direction``. Both are null for a null window."""

    @arrow_udf("double")
    def sequence_log_odds(values: pa.Array) -> pa.Array:
        null_mask = values.is_null().to_numpy(zero_copy_only=False)
        valid_windows = values.drop_null()
        valid_indices = np.flatnonzero(~null_mask)
        scores = np.zeros(len(values))
        for start in range(0, len(valid_windows), _WINDOWS_PER_CHUNK):
            chunk = slice(start, start + _WINDOWS_PER_CHUNK)
            scores[valid_indices[chunk]] = model.log_odds(
                model.steps_of(valid_windows[chunk])
            )
        return pa.array(scores, mask=null_mask)

    return (
        windows_df.withColumn("gru_prob", sigmoid(sequence_log_odds("window_values")))
        .withColumn("gru_direction", direction_label(predicts_rise(col("gru_prob"))))
        .drop("first_date", "window_values")
    )
