"""Dataclass-based ``pyspark.ml`` stages with field-by-field persistence."""

from __future__ import annotations

import dataclasses
import importlib
import json
from collections.abc import Collection, Iterable
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from sideline.functions.names import standard_name
from sideline.runtime import run_concurrently
from sideline.sources.filesystem import FileSystem

# pyspark.ml reads a saved stage's class name from this file.
_METADATA_PATH = "metadata/part-00000"


class NotTrainedError(RuntimeError):
    """Raised when an unfitted estimator is used where a fitted model is required."""


class LeakageError(ValueError):
    """Raised when a model input would leak the target."""


def check_no_leakage(inputs: Iterable[str], outcomes: Collection[str]) -> None:
    """Raise :class:`LeakageError` if an input matches an outcome after name standardization."""
    outcome_names = {standard_name(name) for name in outcomes}
    leaking_inputs = [name for name in inputs if standard_name(name) in outcome_names]
    if leaking_inputs:
        raise LeakageError(
            f"{leaking_inputs} would give the target away and cannot be used as input."
        )


class Storable(MLWritable, MLReadable):
    """Dataclass persistence mixin: saves ``MLWritable`` fields to subfolders, others as JSON."""

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PersistableReader(cls)


@dataclasses.dataclass(eq=False)
class Stage(Model, Storable):
    """Base class for transformers that store all their state in dataclass fields."""

    def __post_init__(self) -> None:
        Params.__init__(self)


@dataclasses.dataclass(eq=False)
class Trainer(Estimator, Storable):
    """Base class for estimators that declare their parameters as dataclass fields."""

    def __post_init__(self) -> None:
        Params.__init__(self)

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Always raise :class:`NotTrainedError`; use the model returned by ``fit`` instead."""
        raise NotTrainedError(
            f"{type(self).__name__} is not trained; use the result of fit()."
        )


def get_qualified_class_name(obj: object) -> str:
    """Return the fully qualified name of an object's class."""
    return f"{type(obj).__module__}.{type(obj).__name__}"


def save_stage(spark: SparkSession, stage: MLWritable, path: str) -> None:
    """Save a stage of this library or of MLlib to a path that does not exist yet."""
    stage.write().session(spark).save(path)


def load_stage(spark: SparkSession, kind: str, path: str) -> MLReadable:
    """Load a saved stage of class ``kind``, as returned by :func:`get_qualified_class_name`."""
    return _import_class(kind).read().session(spark).load(path)


def _import_class(qualified_name: str) -> type:
    module_name, _, class_name = qualified_name.rpartition(".")
    return getattr(importlib.import_module(module_name), class_name)


class _Writer(MLWriter):
    def __init__(self, stage: Storable) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        field_names = [field.name for field in dataclasses.fields(self.stage)]
        values = {name: getattr(self.stage, name) for name in field_names}
        nested = {
            name: value
            for name, value in values.items()
            if isinstance(value, MLWritable)
        }
        save_tasks = [
            partial(save_stage, spark, nested[name], f"{path}/{name}")
            for name in nested
        ]
        run_concurrently(spark, save_tasks)
        metadata = {
            "class": get_qualified_class_name(self.stage),
            "nested": {
                name: get_qualified_class_name(value) for name, value in nested.items()
            },
            "fields": {
                name: value for name, value in values.items() if name not in nested
            },
        }
        # Write the metadata last so that its absence indicates an incomplete save.
        FileSystem(spark).create_text(
            f"{path}/{_METADATA_PATH}", json.dumps(metadata, default=dataclasses.asdict)
        )


class _PersistableReader(MLReader):
    def __init__(self, expected_class: type) -> None:
        super().__init__()
        self.expected = expected_class

    def load(self, path: str) -> Storable:
        spark = self.sparkSession
        fs = FileSystem(spark)
        if not fs.exists(f"{path}/{_METADATA_PATH}"):
            raise FileNotFoundError(
                f"No saved model in {path}: it is missing or half-written."
            )
        metadata = json.loads(fs.read_text(f"{path}/{_METADATA_PATH}"))
        saved_class = _import_class(metadata["class"])
        if not issubclass(saved_class, self.expected):
            raise TypeError(
                f"{path} holds a {saved_class.__name__}, not a {self.expected.__name__}."
            )
        nested_classes = metadata["nested"]
        load_tasks = [
            partial(load_stage, spark, nested_classes[name], f"{path}/{name}")
            for name in nested_classes
        ]
        nested = dict(
            zip(nested_classes, run_concurrently(spark, load_tasks), strict=True)
        )
        return saved_class(**metadata["fields"], **nested)
