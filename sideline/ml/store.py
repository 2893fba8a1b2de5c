"""Versioned model storage that publishes the active model and its report tables atomically."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from sideline.ml.stages import (
    NotTrainedError,
    get_qualified_class_name,
    load_stage,
    save_stage,
)
from sideline.runtime import run_concurrently
from sideline.sources.versions import DraftVersion, Version, VersionedFolder

ACTIVE_MODEL_NAME = "model"


def require_trained(model: object) -> None:
    """Raise :class:`NotTrainedError` unless ``model`` is a ``Transformer``."""
    if not isinstance(model, Transformer):
        raise NotTrainedError(
            f"{type(model).__name__} is not trained; use the result of fit()."
        )


def add_model(draft: DraftVersion, name: str, model: Transformer) -> None:
    """Write a fitted model, including all its stages, to a draft version."""
    require_trained(model)
    save_stage(draft.spark, model, draft.reserve(name))
    draft.notes.setdefault("classes", {})[name] = get_qualified_class_name(model)


def alias_model(draft: DraftVersion, name: str, existing_name: str) -> None:
    """Register ``name`` as an alias for a model already in the draft, without copying it."""
    draft.parts[name] = draft.parts[existing_name]
    draft.notes["classes"][name] = draft.notes["classes"][existing_name]


def save_model(
    spark: SparkSession,
    model: Transformer,
    folder: str,
    reports: Mapping[str, DataFrame] | None = None,
    notes: Mapping[str, Any] | None = None,
) -> Version:
    """Publish ``model`` as the active model in ``folder``, with optional reports and metadata.

    The previous model remains active unless and until all writes succeed.
    """
    with VersionedFolder(spark, folder).publish() as draft:
        draft.notes.update(notes or {})
        run_concurrently(
            spark,
            [
                partial(add_model, draft, ACTIVE_MODEL_NAME, model),
                partial(draft.write_all, reports or {}),
            ],
        )
    return draft


def load_model(
    spark: SparkSession, folder: str, name: str = ACTIVE_MODEL_NAME
) -> Transformer:
    """Load a model from the current version of ``folder``, by default the active model.

    Raises ``FileNotFoundError`` if no such model was fully saved.
    """
    version = VersionedFolder(spark, folder).current()
    model_classes = version.notes.get("classes", {})
    if name not in model_classes:
        raise FileNotFoundError(f"{folder} holds no model called {name!r}.")
    return load_stage(spark, model_classes[name], version.path(name))
