"""Base classes and helpers for persistable ``pyspark.ml`` stages."""

from __future__ import annotations

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import SparkSession


def declare_param(name: str, description: str) -> Param:
    """Declare a parameter on a stage class. Its value must be JSON-serialisable."""
    return Param(Params._dummy(), name, description)


class PersistableStage(DefaultParamsReadable, DefaultParamsWritable):
    """A stage whose state is stored entirely in its parameters."""


class PersistableStageWithData(PersistableStage):
    """A stage that persists a table or nested model in addition to its parameters."""

    def save_data(self, path: str) -> None:
        """Save the state that is not stored in parameters."""
        raise NotImplementedError

    def load_data(self, spark: SparkSession, path: str) -> None:
        """Load the state written by ``save_data``."""
        raise NotImplementedError

    def write(self) -> DefaultParamsWriter:
        return _WriterWithData(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ReaderWithData(cls)


class _WriterWithData(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_data(f"{path}/data")


class _ReaderWithData(DefaultParamsReader):
    def load(self, path: str) -> PersistableStageWithData:
        stage = super().load(path)
        stage.load_data(self.sparkSession, f"{path}/data")
        return stage
