"""Save and load a trained random forest so later sessions can score without retraining."""

from __future__ import annotations

import json
from datetime import date

from pyspark.ml.classification import RandomForestClassificationModel

from keelwatch.churn.models import ForestModel
from keelwatch.errors import UnusableModelError
from keelwatch.sources.files import Location

# The metadata file is written last, so it also serves as the commit marker for the saved model.
_TREES, _DESCRIPTION = "trees", "description.json"


def save_forest(model: ForestModel, trained_as_of: date, model_dir: Location) -> None:
    """Save the model with its feature names and training date, overwriting any existing model."""
    (model_dir / _DESCRIPTION).write_text()
    model.classifier.write().overwrite().save((model_dir / _TREES).path)
    metadata = {"features": model.features, "trained_as_of": trained_as_of.isoformat()}
    (model_dir / _DESCRIPTION).write_text(json.dumps(metadata))


def load_forest(model_dir: Location) -> tuple[ForestModel, date]:
    """Load the saved model and its training date, raising `UnusableModelError` if there is none."""
    if not (metadata_json := (model_dir / _DESCRIPTION).read_text()):
        raise UnusableModelError(f"No churn model is stored at {model_dir.path}")
    metadata = json.loads(metadata_json)
    classifier = RandomForestClassificationModel.load((model_dir / _TREES).path)
    model = ForestModel(classifier, tuple(metadata["features"]))
    return model, date.fromisoformat(metadata["trained_as_of"])
