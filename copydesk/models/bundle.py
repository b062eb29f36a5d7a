"""Model persistence: a classifier bundled with the artifacts needed to serve it."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from copydesk.models.examples import Classifier
from copydesk.models.forest import ForestModel
from copydesk.models.imported import ImportedPipeline
from copydesk.models.linear import LinearModel
from copydesk.operators.cleaning import TextCleaner
from copydesk.operators.labels import (
    LabelMapping,
    read_label_mapping,
    write_label_mapping,
)
from copydesk.sinks import files

_CLASSIFIERS = {
    cls.__name__: cls for cls in (LinearModel, ForestModel, ImportedPipeline)
}


def dictionary_path(model_dir: str) -> str:
    return f"{model_dir}/labels.json"


def _manifest_path(model_dir: str) -> str:
    return f"{model_dir}/model.json"


def _pointer_path(base_dir: str) -> str:
    return f"{base_dir}/current.json"


def set_current_model(spark: SparkSession, base_dir: str, model_dir: str) -> None:
    """Atomically point ``base_dir`` at the model saved in ``model_dir``."""
    files.write_text(
        spark, _pointer_path(base_dir), json.dumps({"model": model_dir}), replace=True
    )


def resolve_model_dir(spark: SparkSession, base_dir: str) -> str:
    """Return the model directory ``base_dir`` points to, or ``base_dir`` if it has no pointer."""
    if not files.exists(spark, _pointer_path(base_dir)):
        return base_dir
    return json.loads(files.read_text(spark, _pointer_path(base_dir)))["model"]


def model_exists(spark: SparkSession, model_dir: str) -> bool:
    return files.exists(spark, _manifest_path(model_dir))


def require_no_model(spark: SparkSession, model_dir: str) -> None:
    """Raise if the directory already contains a model, since consumers may be serving it."""
    if model_exists(spark, model_dir):
        raise FileExistsError(f"{model_dir} already holds a saved model")


@dataclass(frozen=True)
class ModelBundle:
    """A classifier stored with its label mapping and text cleaner so that they stay in sync."""

    classifier: Classifier
    cleaner: TextCleaner
    dictionary: LabelMapping = field(default_factory=dict)
    provenance: Mapping[str, Any] = field(default_factory=dict)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the bundle, manifest last, so a failed save commits no model and can be retried."""
        require_no_model(spark, model_dir)
        parts_dir = f"parts-{uuid.uuid4().hex[:12]}"
        self.classifier.save(spark, f"{model_dir}/{parts_dir}/classifier")
        self.cleaner.save(spark, f"{model_dir}/{parts_dir}/cleaning")
        write_label_mapping(spark, dictionary_path(model_dir), self.dictionary)
        manifest = {
            "classifier": type(self.classifier).__name__,
            "parts": parts_dir,
            "provenance": self.provenance,
        }
        files.write_text(
            spark, _manifest_path(model_dir), json.dumps(manifest, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> ModelBundle:
        """Load the current model for ``base_dir``, as determined by ``resolve_model_dir``."""
        model_dir = resolve_model_dir(spark, base_dir)
        manifest = json.loads(files.read_text(spark, _manifest_path(model_dir)))
        parts_dir = f"{model_dir}/{manifest['parts']}"
        return cls(
            _CLASSIFIERS[manifest["classifier"]].load(spark, f"{parts_dir}/classifier"),
            TextCleaner.load(spark, f"{parts_dir}/cleaning"),
            read_label_mapping(spark, dictionary_path(model_dir)),
            manifest["provenance"],
        )
