"""Ad hoc SQL queries over the published layers."""

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from meterlake.plans import buildings_layer, context_layer, household_layer
from meterlake.plans.layer import Layer, LayerNotBuiltError
from meterlake.sources.store import Store

_LAYER_OPENERS = {
    household_layer.NAME: household_layer.open_household_layer,
    buildings_layer.LAYER_NAME: buildings_layer.open_buildings_layer,
    context_layer.NAME: context_layer.open_context_layer,
}


def publish_stored_layers(spark: SparkSession, location: str) -> list[Layer]:
    """Publish every layer that has been built in a store."""
    properties = Store(spark, location).properties
    layers = [
        opener(spark, location)
        for name, opener in _LAYER_OPENERS.items()
        if name in properties
    ]
    if not layers:
        raise LayerNotBuiltError(f"No layer has been built in {location} yet")
    return [layer.publish() for layer in layers]


def run_read_only(spark: SparkSession, statement: str, **parameters) -> DataFrame:
    """Run a single SQL query, binding its ``:name`` parameters; reject any other statement.

    This guards against accidents, such as a pasted ``DROP`` or ``INSERT``. It is no substitute
    for access control on the storage.
    """
    try:
        # DESCRIBE QUERY only parses if the statement is a query, and does not execute it.
        spark.sql(f"DESCRIBE QUERY {statement}", args=parameters)
    except ParseException as error:
        raise ValueError(f"Not a single read-only query: {error}") from error
    return spark.sql(statement, args=parameters)
