"""Persistence of fitted model parameters for later scoring."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from candlemill.sources.filesystem import Folder


class SavedModel:
    """Base class for small dataclasses of model parameters, stored as ``<ClassName>.json``."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the parameters to ``folder``."""
        json_text = json.dumps(asdict(self), indent=2)
        Folder(spark, folder).write_text(f"{type(self).__name__}.json", json_text)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model from the parameters written by ``save``."""
        json_text = Folder(spark, folder).read_text(f"{cls.__name__}.json")
        if not json_text:
            raise FileNotFoundError(f"no saved {cls.__name__} in {folder}")
        return cls(**json.loads(json_text))
