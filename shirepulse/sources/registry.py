"""Registry of the datasets that may be extracted and loaded, mapping user-facing names to portal ids."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirepulse.errors import UnknownDatasetError
from shirepulse.frames import create_literal_df


@dataclass(frozen=True)
class Registry:
    """A lookup table of unique ``dataset_id`` values and their ``dataset_name``."""

    datasets: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, ids_by_name: Mapping[str, str]) -> Self:
        """Create a registry from a small mapping of dataset names to ids."""
        return cls(
            create_literal_df(
                spark, ids_by_name.items(), "dataset_name string, dataset_id string"
            )
        )

    def resolve(self, name: str) -> str:
        """Return the dataset id for ``name``, raising if the name is unknown or ambiguous."""
        matches = self.datasets.filter(F.col("dataset_name") == name).take(2)
        if len(matches) != 1:
            raise UnknownDatasetError(
                f"{'Several datasets are' if matches else 'No dataset is'} named {name!r}."
            )
        return matches[0].dataset_id

    def only_registered(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``dataset_id`` is registered."""
        return df.join(self.datasets, "dataset_id", "left_semi")
