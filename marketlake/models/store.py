"""Save and load fitted models in the lake, with the same versioning as tables."""

import uuid
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql.types import StructType

from marketlake.sources.database import Database

Fitted = TypeVar("Fitted", bound=Model)


def store_model(lake: Database, name: str, model: Fitted, **metadata) -> Fitted:
    """Save a model and its scoring metadata, replacing the previous version only once the write completes.

    Use the returned copy for scoring. A freshly fitted classifier references the session through
    its training summary, and a session that has observed a metric cannot be serialized to executors.
    """
    folder = f"fitted-{uuid.uuid4().hex}"
    model_db = _model_database(lake)
    model.save(f"{model_db.path(name)}/{folder}")
    model_db.commit(name, StructType(), [], notes={"folder": folder, **metadata})
    return load_model(lake, name, type(model))[0]


def load_model(
    lake: Database, name: str, model_class: type[Fitted]
) -> tuple[Fitted, dict]:
    """Load the current version of the named model and its metadata."""
    model_db = _model_database(lake)
    metadata = model_db.current(name).notes
    return model_class.load(f"{model_db.path(name)}/{metadata['folder']}"), metadata


def _model_database(lake: Database) -> Database:
    """Return the model database, which uses a separate folder so that models are not listed as tables."""
    return Database(lake.spark, f"{lake.root}/models")
