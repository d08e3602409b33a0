"""Versioned model persistence on shared storage.

Each save creates a new numbered directory under the model path, containing the factor table as Parquet
and a ``model.json`` manifest that is written last. Nothing is overwritten, so a failed save cannot corrupt
an earlier version and concurrent readers are unaffected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellrank.errors import UnusableModelError
from dwellrank.model.factors import FactorModel, ModelSize
from dwellrank.settings import ModelParams
from dwellrank.sources.files import Location
from dwellrank.sources.scratch import write_with_metrics

_MANIFEST_FILE = "model.json"
_FACTORS_DIR = "factors"


@dataclass(frozen=True)
class Snapshot:
    """A saved model with its completed epoch count and a fingerprint of its training inputs."""

    model: FactorModel
    epochs_done: int
    fingerprint: str | None

    @property
    def is_finished(self) -> bool:
        return self.epochs_done == self.model.params.n_epochs


class ModelStore:
    """Stores models and training checkpoints under one path. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Location(spark, path)

    def save(
        self,
        factors: DataFrame,
        params: ModelParams,
        by: Sequence[str] = (),
        epochs_done: int | None = None,
        fingerprint: str | None = None,
    ) -> FactorModel:
        """Write the factors as a new version, partitioned by the ``by`` columns, and return the reloaded model."""
        versions = [int(name) for name in self.folder.names() if name.isdigit()]
        version_dir = self.folder / f"{max(versions, default=0) + 1:06d}"
        size = write_with_metrics(
            factors,
            (version_dir / _FACTORS_DIR).path,
            ModelSize.measures(),
            partitionBy=list(by),
        )
        manifest = {
            "params": asdict(params),
            "by": list(by),
            "size": size,
            "epochs_done": params.n_epochs if epochs_done is None else epochs_done,
            "fingerprint": fingerprint,
            "schema": factors.schema.jsonValue(),
        }
        (version_dir / _MANIFEST_FILE).write_json(manifest)
        return self._open(version_dir).model

    def load(self) -> FactorModel:
        """Load the latest fully trained model."""
        model = next(
            (snapshot.model for snapshot in self._snapshots() if snapshot.is_finished),
            None,
        )
        if model is None:
            raise UnusableModelError(
                f"there is no finished model at {self.folder.path}"
            )
        return self.verified(model)

    def verified(self, model: FactorModel) -> FactorModel:
        """Validate that a stored model's counts match its manifest, and return the model."""
        actual_size = ModelSize(
            *model.factors.filter("features IS NOT NULL")
            .agg(*ModelSize.measures().values())
            .first()
        )
        if actual_size != model.size:
            raise UnusableModelError(
                f"the model at {self.folder.path} has {actual_size} instead of {model.size}"
            )
        return model

    def latest(self) -> Snapshot | None:
        """Return the most recent snapshot, whether or not training finished."""
        return next(self._snapshots(), None)

    def _snapshots(self) -> Iterator[Snapshot]:
        for name in reversed(self.folder.names()):
            if name.isdigit() and (self.folder / name / _MANIFEST_FILE).exists():
                yield self._open(self.folder / name)

    @staticmethod
    def _open(version_dir: Location) -> Snapshot:
        if not (version_dir / _FACTORS_DIR).exists():
            raise UnusableModelError(
                f"the model at {version_dir.path} has lost its factors"
            )
        manifest = (version_dir / _MANIFEST_FILE).read_json()
        schema = StructType.fromJson(manifest["schema"])
        factors = (
            version_dir.spark.read.schema(schema)
            .parquet((version_dir / _FACTORS_DIR).path)
            .select(schema.names)
        )
        params = ModelParams(**manifest["params"])
        size = ModelSize(**manifest["size"])
        model = FactorModel(factors, params, size, tuple(manifest["by"]))
        return Snapshot(model, manifest["epochs_done"], manifest["fingerprint"])
