"""Model serialization to JSON and Parquet, which are portable and execute no code on load."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import fields, is_dataclass
from typing import Any, TypeVar, get_args, get_origin, get_type_hints

import numpy as np
from pyspark.sql import DataFrame

from tauline.storage.location import Location
from tauline.storage.tables import get_current_folder, is_published, new_snapshot

Model = TypeVar("Model")

_DOCUMENT_FILENAME = "document.json"


def _serialize(value: Any, folder: Location) -> Any:
    """Convert ``value`` to JSON-compatible types. DataFrames are written to ``folder`` and referenced by name."""
    if is_dataclass(value):
        return {
            field.name: _serialize(getattr(value, field.name), folder)
            for field in fields(value)
        }
    if isinstance(value, dict):
        return {key: _serialize(item, folder) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_serialize(item, folder) for item in value]
    if isinstance(value, DataFrame):
        table_name = f"table-{len(folder.children())}"
        value.write.parquet((folder / table_name).path)
        return table_name
    return value.tolist() if isinstance(value, np.ndarray) else value


def _deserialize(target_type: Any, value: Any, folder: Location) -> Any:
    if is_dataclass(target_type):
        hints = get_type_hints(target_type)
        return target_type(
            **{
                name: _deserialize(hint, value[name], folder)
                for name, hint in hints.items()
            }
        )
    if get_origin(target_type) is dict:
        return {
            key: _deserialize(get_args(target_type)[1], item, folder)
            for key, item in value.items()
        }
    if get_origin(target_type) in (list, tuple):
        return get_origin(target_type)(
            _deserialize(get_args(target_type)[0], item, folder) for item in value
        )
    if DataFrame in (target_type, *get_args(target_type)) and value is not None:
        return folder.spark.read.parquet((folder / value).path)
    return np.array(value) if target_type is np.ndarray else value


def save_model(model: Any, location: Location) -> None:
    """Publish a fitted model or encoder, replacing the one at ``location``."""
    with new_snapshot(location) as folder:
        document = {"kind": type(model).__name__, "state": _serialize(model, folder)}
        (folder / _DOCUMENT_FILENAME).create(json.dumps(document).encode())


def load_model(model_class: type[Model], location: Location) -> Model:
    """Load the latest model written to ``location`` by :func:`save_model`."""
    folder = get_current_folder(location)
    document = json.loads((folder / _DOCUMENT_FILENAME).read_bytes())
    if document["kind"] != model_class.__name__:
        raise TypeError(
            f"{location.path} holds a {document['kind']}, not a {model_class.__name__}"
        )
    return _deserialize(model_class, document["state"], folder)


def load_or_fit_model(
    model_class: type[Model], location: Location, fit: Callable[[], Model]
) -> Model:
    """Load the model at ``location``, or call ``fit`` and save the result if none exists."""
    if is_published(location):
        return load_model(model_class, location)
    model = fit()
    save_model(model, location)
    return model
