"""Model persistence, a catalog of deployed models, and a registry that tracks the serving version."""

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from larder.models.ensemble import MAX_MODEL_NODES, NODE_SCHEMA, TreeEnsemble
from larder.sources.filesystem import Location
from larder.sources.parquet import escape_glob

MANIFEST_FILE = "_model.json"
MAX_VERSIONS = 10_000
NODES_PER_FILE = 250_000


def save_model(spark: SparkSession, model: TreeEnsemble, path: str) -> None:
    """Overwrite the directory at `path` with the model's nodes as Parquet. The manifest is written last."""
    write_nodes(spark, model.nodes, path)
    manifest = {
        "feature_names": model.feature_names,
        "classes": model.classes,
        "params": dict(model.params),
    }
    (Location(spark, path) / MANIFEST_FILE).create_json(manifest)


def write_nodes(spark: SparkSession, nodes: pa.Table, path: str) -> None:
    spark.createDataFrame(nodes).coalesce(
        1 + nodes.num_rows // NODES_PER_FILE
    ).write.mode("overwrite").parquet(path)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a fully written model exists at `path`."""
    return (Location(spark, path) / MANIFEST_FILE).exists()


def read_model(spark: SparkSession, path: str) -> tuple[dict, DataFrame]:
    """Read a model's manifest and node table. Raises `FileNotFoundError` if it is missing or partially written."""
    if not has_model(spark, path):
        raise FileNotFoundError(f"no model at {path}")
    nodes = spark.read.schema(from_arrow_schema(NODE_SCHEMA)).parquet(escape_glob(path))
    return (Location(spark, path) / MANIFEST_FILE).read_json(), nodes


def load_model(spark: SparkSession, path: str) -> TreeEnsemble:
    manifest, nodes = read_model(spark, path)
    return TreeEnsemble(nodes=_collect_nodes(nodes), **manifest)


class ModelCatalog:
    """A catalog of deployed models, backed by two tables.

    `versions` has one row per model (model_id, deployed_at, feature_names, params) and `nodes` one per tree node.
    """

    def __init__(self, versions: DataFrame, nodes: DataFrame):
        self.versions = versions
        self.nodes = nodes

    @cached_property
    def history(self) -> list[Row]:
        """Model versions sorted by deployment time, then by ID. The last one is the current model."""
        rows = self.versions.limit(MAX_VERSIONS + 1).collect()
        if len(rows) > MAX_VERSIONS:
            raise ValueError(f"a catalog holds at most {MAX_VERSIONS} models")
        return sorted(rows, key=lambda row: (row.deployed_at, row.model_id))

    def load(self, versions: Sequence[Row]) -> dict[int, TreeEnsemble]:
        """Load the models for the given `history` rows, keyed by model ID in input order."""
        nodes = _collect_nodes(
            self.nodes.where(
                col("model_id").isin([version.model_id for version in versions])
            )
        )
        models = {}
        for version in versions:
            model_nodes = nodes.filter(pc.field("model_id") == version.model_id)
            classes = range(pc.max(model_nodes["class_code"]).as_py() + 1)
            models[version.model_id] = TreeEnsemble(
                version.feature_names, classes, model_nodes, version.params.asDict()
            )
        return models

    def current(self) -> TreeEnsemble:
        if not self.history:
            raise LookupError("no model has been deployed")
        (model,) = self.load(self.history[-1:]).values()
        return model

    def live_at(self, timestamp: Column) -> Column:
        """Return the ID of the serving model as of `timestamp`, or null before the first deployment."""
        serving_id = when(lit(False), lit(None).cast("bigint"))
        for version in reversed(self.history):
            serving_id = serving_id.when(
                timestamp >= lit(version.deployed_at.isoformat()).cast("timestamp_ntz"),
                version.model_id,
            )
        return serving_id


class ModelRegistry:
    """A directory of numbered model versions, with an append-only promotion log that tracks the serving version.

    Versions are immutable and can only be promoted once fully written, so a scorer never reads a partial model.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Location(spark, root) / "versions"
        self._promotions = Location(spark, root) / "promotions"

    def path(self, version: int) -> str:
        return f"{self._versions.path}/{version:08d}"

    def publish(self, model: TreeEnsemble) -> int:
        """Save the model as a new version and return its number."""
        version = max(_list_numeric_entries(self._versions), default=0) + 1
        save_model(self._spark, model, self.path(version))
        return version

    def promote(self, version: int, **metadata) -> None:
        """Make `version` the serving version and record `metadata` in the promotion log."""
        if not has_model(self._spark, self.path(version)):
            raise FileNotFoundError(f"version {version} has not been published")
        entry = (
            self._promotions
            / f"{max(_list_numeric_entries(self._promotions), default=0) + 1:08d}"
        )
        entry.create_json({"version": version, **metadata})

    def promotions(self) -> list[dict]:
        """Return all promotions, oldest first."""
        return [
            (self._promotions / f"{entry_id:08d}").read_json()
            for entry_id in _list_numeric_entries(self._promotions)
        ]

    def serving_version(self) -> int | None:
        entry_ids = _list_numeric_entries(self._promotions)
        return (
            (self._promotions / f"{entry_ids[-1]:08d}").read_json()["version"]
            if entry_ids
            else None
        )

    def load(self, version: int | None = None) -> TreeEnsemble:
        """Load the given model version, defaulting to the serving version."""
        version = self.serving_version() if version is None else version
        if version is None:
            raise LookupError("no version is in service")
        return load_model(self._spark, self.path(version))


def _list_numeric_entries(directory: Location) -> list[int]:
    return [int(name) for name in directory.names() if name.isdigit()]


def _collect_nodes(nodes: DataFrame) -> pa.Table:
    table = nodes.limit(MAX_MODEL_NODES + 1).toArrow()
    if table.num_rows > MAX_MODEL_NODES:
        raise ValueError(f"cannot load more than {MAX_MODEL_NODES} tree nodes at once")
    return table
