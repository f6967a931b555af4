"""Versioned model registry."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from wardwatch.sources.outputs import CommitStore


@dataclass(frozen=True)
class Deployment:
    """A loaded model and the version under which it is deployed."""

    version: int
    model: PipelineModel


class ModelRegistry(CommitStore):
    """A directory of model versions. The highest fully committed version is live, so deployments are atomic."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._loaded: Deployment | None = None

    def deploy(
        self, model: PipelineModel, version: int | None = None, **metadata
    ) -> None:
        """Save a model with its preprocessing stages and ``metadata``. Defaults to the next version."""
        if not self.commit(
            lambda version_dir: model.save(f"{version_dir}/model"), version, **metadata
        ):
            raise FileExistsError(
                f"Version {version} is already deployed in {self.path}."
            )

    def load(self, version: int) -> PipelineModel:
        """Load the given version, whether or not it is live."""
        return PipelineModel.load(f"{self.folder_of(version)}/model")

    def latest(self) -> Deployment | None:
        """Return the live deployment, or ``None`` if there is none. The model is cached until the version changes."""
        version = max(self.commits(), default=None)
        if version is not None and (
            self._loaded is None or self._loaded.version != version
        ):
            self._loaded = Deployment(version, self.load(version))
        return self._loaded

    def require_latest(self) -> PipelineModel:
        """Return the live model, raising ``FileNotFoundError`` if none is deployed."""
        deployment = self.latest()
        if deployment is None:
            raise FileNotFoundError(f"No model is deployed in {self.path}.")
        return deployment.model
