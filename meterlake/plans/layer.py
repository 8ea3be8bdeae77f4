"""A layer groups the tables and views of one subject area under names that analysts can query."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from meterlake.rules import DEFAULT_RULES, Rules
from meterlake.sources.store import Snapshot


class LayerNotBuiltError(FileNotFoundError):
    """A job needs a stored layer that has not been built yet."""


@dataclass(frozen=True)
class Layer:
    """Named relations, their business rules and the row counts of the stored tables."""

    name: str
    relations: Mapping[str, DataFrame]
    rules: Rules = DEFAULT_RULES
    row_counts: Mapping[str, int] = field(default_factory=dict)

    def __getitem__(self, relation: str) -> DataFrame:
        return self.relations[relation]

    def publish(self) -> "Layer":
        """Register each relation as a temp view, named ``<layer>_<relation>`` to avoid clashes."""
        for relation, df in self.relations.items():
            df.createOrReplaceTempView(f"{self.name}_{relation}")
        return self


def get_layer_properties(store: Snapshot, name: str) -> dict:
    """Return a layer's stored properties, or raise `LayerNotBuiltError` if it is not built."""
    if name not in store.properties:
        raise LayerNotBuiltError(
            f"The {name} layer has not been built in {store.location} yet"
        )
    return store.properties[name]
