"""Feature preparation: median / mode imputation, centring and scaling, one-hot slots.

Fitting runs a few aggregates over the training rows and brings back only the
statistics (one number per numeric feature, the levels of each categorical
feature).  Applying them is a single projection of built-in expressions that
stays inside whole-stage codegen; the fitted state is plain JSON, so the
transformer saves and loads with Spark ML persistence.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credrisk.functions.columns import nan_to_null
from credrisk.operators.ordered import exact_quantiles
from credrisk.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@dataclass
class EncoderState:
    """Fitted statistics of the feature encoder."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    mode_counts: dict[str, int] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)
    numeric_categorical: list[str] = field(default_factory=list)
    #: Mean of every slot over the fitted rows, which explanations compare with.
    slot_means: list[float] = field(default_factory=list)

    def scale(self, c: str) -> float:
        s = self.stds.get(c)
        return 1.0 if not s else float(s)

    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in self.numeric]
        for c in self.categorical:
            names += [f"cat__{c}_{lvl}" for lvl in self.levels[c]]
        return names

    def feature_slots(self) -> dict[str, range]:
        """Which slots of the encoded vector each feature takes."""
        slots, at = {}, 0
        for c in [*self.numeric, *self.categorical]:
            width = len(self.levels[c]) if c in self.categorical else 1
            slots[c], at = range(at, at + width), at + width
        return slots

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "EncoderState":
        return EncoderState(**json.loads(text))


def _is_number(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                           T.DecimalType))


def fit_medians(df: DataFrame, numeric: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values for an even count)."""
    if not numeric:
        return {}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in numeric
    ])).alias("kv")).select("kv.column", "kv.value")
    rows = exact_quantiles(stacked, "value", [0.5], ["column"]).collect()
    out = {c: None for c in numeric}
    out.update({r["column"]: r["q"] for r in rows})
    return out


def level_counts(df: DataFrame, categorical: Sequence[str]) -> dict[str, dict[str, int]]:
    """Rows per value of each column, values sorted.

    Values compare as stored; integer-coded columns sort as numbers.  Counts
    are aggregated per (column, value) with map-side combining, so only the
    distinct values come back to the driver.
    """
    if not categorical:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                      (F.col(c).cast("double") if _is_number(types[c]) else F.lit(None).cast("double")).alias("num"))
             for c in categorical]
    counts = (df.select(F.explode(F.array(*items)).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
              .groupBy("column", "value", "num").agg(F.count(F.lit(1)).alias("n")))
    rows = counts.collect()
    found = {}
    for c in categorical:
        mine = [r for r in rows if r["column"] == c]
        key = (lambda r: (r["num"], r["value"])) if _is_number(types[c]) else (lambda r: r["value"].encode("utf-8"))
        found[c] = {r["value"]: int(r["n"]) for r in sorted(mine, key=key)}
    return found


def modes_and_levels(found: dict[str, dict[str, int]]) -> tuple[dict, dict, dict]:
    """Modes (ties to the smallest value), their counts, and sorted levels per column of :func:`level_counts`."""
    modes = {c: max(counts, key=counts.get, default=None) for c, counts in found.items()}
    return modes, {c: found[c].get(mode, 0) for c, mode in modes.items()}, {c: list(counts) for c, counts in found.items()}


def fit_categories(df: DataFrame, categorical: Sequence[str]) -> tuple[dict, dict, dict]:
    """Modes (ties to the smallest value), their counts, and sorted levels per column."""
    return modes_and_levels(level_counts(df, categorical))


def _slot_means(numeric: Sequence[str], found: dict[str, dict[str, int]], modes: dict[str, str | None], n: int) -> list[float]:
    """Mean of every slot over the n fitted rows: centred numbers have mean 0, and missing categories take the mode."""
    means = [0.0] * len(numeric)
    for c, counts in found.items():
        missing = n - sum(counts.values())
        means += [(k + (missing if level == modes[c] else 0)) / n for level, k in counts.items()]
    return means


def fit_encoder(df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
                categorical: Sequence[str] = CATEGORICAL_FEATURES) -> EncoderState:
    """Fit imputation, scaling and one-hot statistics on ``df`` (the training rows)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    medians = fit_medians(df, numeric)
    imputed = [F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(medians[c]).cast("double")) for c in numeric]
    moments = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(x).alias(f"m{i}") for i, x in enumerate(imputed)],
                     *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(imputed)]).first()
    found = level_counts(df, categorical)
    modes, mode_counts, levels = modes_and_levels(found)
    return EncoderState(
        numeric=list(numeric), categorical=list(categorical), medians=medians,
        means={c: moments[f"m{i}"] for i, c in enumerate(numeric)},
        stds={c: moments[f"s{i}"] for i, c in enumerate(numeric)},
        modes=modes, mode_counts=mode_counts, levels=levels,
        numeric_categorical=[c for c in categorical if _is_number(types[c])],
        slot_means=_slot_means(numeric, found, modes, moments["n"]))


def encoded_array(state: EncoderState) -> Column:
    """The encoded feature vector as ARRAY<DOUBLE>, laid out as ``state.feature_names()``.

    Numbers: a null (or NaN) takes the median, then (x - mean) / scale.
    Categories: a null takes the mode; one slot per fitted level, an unseen
    value giving all zeros.
    """
    slots: list[Column] = []
    for c in state.numeric:
        x = F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(state.medians[c]).cast("double"))
        slots.append(((x - F.lit(state.means[c] or 0.0)) / F.lit(state.scale(c))).cast("double"))
    for c in state.categorical:
        if c in state.numeric_categorical:
            raw = F.col(c).cast("long").cast("string")
        else:
            raw = F.col(c).cast("string")
        v = F.coalesce(raw, F.lit(state.modes.get(c)))
        for lvl in state.levels[c]:
            slots.append(F.when(v == F.lit(lvl), F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.array(*slots)


class FeatureEncoderModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Spark ML transformer applying a fitted :class:`EncoderState`; saved with the pipeline."""

    state = Param(Params._dummy(), "state", "fitted encoder statistics as JSON", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, state: str | None = None, outputCol: str = "features"):
        super().__init__()
        self._setDefault(outputCol="features")
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def encoder_state(self) -> EncoderState:
        return EncoderState.from_json(self.getOrDefault(self.state))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = encoded_array(self.encoder_state())
        return dataset.withColumn(self.getOrDefault(self.outputCol), array_to_vector(col))
