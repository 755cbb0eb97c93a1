"""A trained classifier and its serialization to a table with one row per neuron or filter."""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tonemill.cluster import create_local_df
from tonemill.models.activations import ACTIVATIONS, Activation
from tonemill.models.networks import ConvNet, Network, Perceptron, flatten
from tonemill.operators.embedding import Embedding
from tonemill.operators.features import SEQUENCE_LENGTH
from tonemill.sources.outputs import Table

# Cap the unit count, since dense weights are held in memory by every task and collected to the driver on load.
MAX_UNITS = 20_000

_UNIT_SCHEMA = (
    "layer_no int, unit_no bigint, filter_width int, weights array<double>, bias double"
)
_EMBEDDING_LAYER = 0
_PRETRAINED_LAYER = -1


@dataclass(frozen=True, eq=False)
class Classifier:
    """A network with its weights and input preprocessing settings.

    Attributes:
        embedding: the vocabulary and vectors of a convolutional network. Perceptrons do not have one.
        sequence_length: the number of tokens per post passed to a convolutional network.
        stem: whether tokens are stemmed before their vectors are looked up.
        pretrained: the ``word`` and ``vector`` table a perceptron pools. If set, the saved model is self-contained.
    """

    network: Network
    weights: np.ndarray
    embedding: Embedding | None = None
    sequence_length: int = SEQUENCE_LENGTH
    stem: bool = True
    pretrained: DataFrame | None = None

    def __post_init__(self):
        if sum(shape[0] for shape, _ in self.network.layout()[1::2]) > MAX_UNITS:
            raise ValueError(f"A model must have from 1 to {MAX_UNITS} units.")
        if (
            self.weights.shape != (self.network.parameters,)
            or not np.isfinite(self.weights).all()
        ):
            raise ValueError(
                f"The network needs {self.network.parameters} finite weights."
            )
        if isinstance(self.network, ConvNet):
            if (
                self.embedding is None
                or self.embedding.dimension != self.network.dimension
            ):
                raise ValueError(
                    f"The filters need an embedding of width {self.network.dimension}."
                )
            if self.network.widths[-1] > self.sequence_length:
                raise ValueError(
                    f"A filter of width {self.network.widths[-1]} does not fit into the sequences."
                )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as a single table, so the weights and embedding are always overwritten together."""
        model_df = create_local_df(spark, self._units(), _UNIT_SCHEMA).coalesce(1)
        if self.embedding is not None:
            matrix_df = self.embedding.matrix.withColumnsRenamed(
                {"token_id": "unit_no"}
            )
            model_df = model_df.unionByName(
                matrix_df.withColumn("layer_no", F.lit(_EMBEDDING_LAYER)),
                allowMissingColumns=True,
            )
        elif self.pretrained is not None:
            words_df = self.pretrained.select(
                "word", "vector", F.lit(_PRETRAINED_LAYER).alias("layer_no")
            )
            model_df = model_df.unionByName(words_df, allowMissingColumns=True)
        activation = (
            self.network.activation if isinstance(self.network, Perceptron) else "relu"
        )
        options = {
            "activation": activation,
            "sequence_length": self.sequence_length,
            "stem": self.stem,
        }
        if custom_activation := self.network.own_activation:
            options |= {
                "activation": custom_activation.name,
                "activation_signature": custom_activation.signature,
            }
        Table(spark, path).replace(
            model_df.withColumns(
                {name: F.lit(value) for name, value in options.items()}
            )
        )

    @staticmethod
    def load(
        spark: SparkSession, path: str, activation: Activation | None = None
    ) -> "Classifier":
        """Load a classifier written by :meth:`save`. If it uses a custom ``activation``, pass the same one here."""
        model_df = Table(spark, path).read()
        layers = _group_units_by_layer(
            model_df.filter(F.col("layer_no") > _EMBEDDING_LAYER)
        )
        options = layers[0][0]
        if "kind" not in model_df.columns:
            words_df = model_df.filter(F.col("layer_no") == _PRETRAINED_LAYER)
            pretrained_df = (
                words_df.select("word", "vector")
                if "vector" in model_df.columns
                else None
            )
            network, weights = _build_perceptron(
                layers, _resolve_activation(options, activation)
            )
            return Classifier(
                network,
                weights,
                None,
                options.sequence_length,
                options.stem,
                pretrained_df,
            )
        matrix_df = model_df.filter(
            F.col("layer_no") == _EMBEDDING_LAYER
        ).withColumnRenamed("unit_no", "token_id")
        embedding = Embedding.from_matrix(matrix_df)
        return Classifier(
            *_build_convnet(layers, embedding.dimension),
            embedding,
            options.sequence_length,
            options.stem,
        )

    def _units(self) -> list[tuple]:
        tensors = self.network.tensors(self.weights.astype(np.float64))
        matrices, biases = tensors[::2], tensors[1::2]
        if isinstance(self.network, ConvNet):
            matrices[0] = np.split(matrices[0], np.cumsum(self.network.widths)[:-1])
        return [
            (
                layer_no,
                unit_no,
                len(unit) if unit.ndim == 2 else None,
                unit.ravel(),
                bias,
            )
            for layer_no, layer in enumerate(zip(matrices, biases), 1)
            for unit_no, (unit, bias) in enumerate(zip(*layer))
        ]


def perceptron_from_units(
    units_df: DataFrame, activation: str | Activation
) -> Classifier:
    """Build a perceptron from ``layer_no``, ``unit_no``, ``weights`` and ``bias`` rows. Raises on a shape mismatch."""
    return Classifier(*_build_perceptron(_group_units_by_layer(units_df), activation))


def convnet_from_units(units_df: DataFrame, embedding: Embedding) -> Classifier:
    """Build a convolutional classifier from unit rows, with filters in layer 1 and the output unit in layer 2."""
    return Classifier(
        *_build_convnet(_group_units_by_layer(units_df), embedding.dimension), embedding
    )


def _resolve_activation(
    options: Row, custom_activation: Activation | None
) -> str | Activation:
    if options.activation in ACTIVATIONS and custom_activation is None:
        return options.activation
    if custom_activation is None:
        raise ValueError(
            f"The model needs the activation {options.activation}, which has to be passed in."
        )
    if options.activation in ACTIVATIONS or not np.allclose(
        custom_activation.signature, options.activation_signature
    ):
        raise ValueError(
            f"The model needs the activation {options.activation}, and {custom_activation.name} is another function."
        )
    return custom_activation


def _group_units_by_layer(units_df: DataFrame) -> list[list[Row]]:
    rows = units_df.orderBy("layer_no", "unit_no").limit(MAX_UNITS + 1).collect()
    if not 0 < len(rows) <= MAX_UNITS:
        raise ValueError(f"A model must have from 1 to {MAX_UNITS} units.")
    layers = [list(layer) for _, layer in groupby(rows, lambda row: row.layer_no)]
    for layer_no, layer in enumerate(layers, 1):
        if [(unit.layer_no, unit.unit_no) for unit in layer] != [
            (layer_no, unit_no) for unit_no in range(len(layer))
        ]:
            raise ValueError(
                f"Layer {layer_no} of the model has missing or repeated units."
            )
    if len(layers) < 2 or len(layers[-1]) != 1:
        raise ValueError(
            "A model must end in a single output unit, with at least one layer before it."
        )
    return layers


def _build_weight_matrix(layer: list[Row], num_inputs: int) -> np.ndarray:
    for unit in layer:
        if len(unit.weights) != num_inputs:
            name = f"Unit {unit.unit_no} of layer {unit.layer_no}"
            raise ValueError(
                f"{name} has {len(unit.weights)} weights for {num_inputs} inputs."
            )
    return np.array([unit.weights for unit in layer], np.float64)


def _build_perceptron(
    layers: list[list[Row]], activation: str | Activation
) -> tuple[Network, np.ndarray]:
    sizes = [len(layers[0][0].weights), *map(len, layers)]
    tensors = []
    for layer, num_inputs in zip(layers, sizes):
        tensors += [
            _build_weight_matrix(layer, num_inputs),
            [unit.bias for unit in layer],
        ]
    return Perceptron(tuple(sizes[1:-1]), activation, sizes[0]), flatten(tensors)


def _build_convnet(
    layers: list[list[Row]], dimension: int
) -> tuple[Network, np.ndarray]:
    if len(layers) != 2:
        raise ValueError(
            "A convolutional model must have a layer of filters and an output layer."
        )
    filters = sorted(layers[0], key=lambda unit: len(unit.weights))
    widths = tuple(
        unit.filter_width or len(unit.weights) // dimension for unit in filters
    )
    taps = [
        _build_weight_matrix([unit], width * dimension)
        for unit, width in zip(filters, widths)
    ]
    output_weights = _build_weight_matrix(layers[1], len(filters))[
        0, [unit.unit_no for unit in filters]
    ]
    return ConvNet(widths, dimension), flatten(
        [*taps, [unit.bias for unit in filters], output_weights, layers[1][0].bias]
    )
