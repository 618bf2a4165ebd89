"""The model store: files at `<folder>/<segment>_<feature_view>/model.cb`, in a table or on a file system.

Both backends are read as rows of `file_path`, `bias` and `trees`, so deployed and newly trained models are
discovered and loaded by the same code. On a file system, each model is a JSON document with `bias` and `trees`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import MISSING_MODEL, SCORING_FAILED, PipelineFault
from holdfast.learning.model import Ensemble, ModelKey, TreeModel
from holdfast.settings import Capacity
from holdfast.sources.storage import exists, read_folder, write_document
from holdfast.sources.tables import MODEL_FIELDS

logger = logging.getLogger(__name__)

MODEL_FILE_NAME = "model.cb"


def _with_model_metadata(model_files: DataFrame) -> DataFrame:
    """Add each file's `status` and, if it is loadable, the folder, segment and feature view parsed from its path."""
    path_parts = F.split("file_path", "/")
    name = F.get(path_parts, 1)
    view = F.substring_index(name, "_", -1)
    status = (
        F.when(
            (F.size(path_parts) != 3) | (F.get(path_parts, 2) != MODEL_FILE_NAME),
            "ignored",
        )
        .when(~name.contains("_"), "bad_name")
        .when(F.expr("bias IS NULL OR trees IS NULL"), "unreadable")
        .otherwise("loaded")
    )
    model = F.struct(
        path_parts[0].alias("folder"),
        F.left(name, F.length(name) - F.length(view) - 1).alias("segment"),
        view.alias("feature_view"),
        "bias",
        "trees",
    )
    metadata_df = model_files.withColumns(
        {"status": status, "model": F.when(status == "loaded", model)}
    )
    return metadata_df.select("file_path", "status", "model.*")


def build_registry(model_files: DataFrame) -> DataFrame:
    """List every stored file with its model metadata and input features, or the reason it is skipped."""
    features = F.flatten(F.array_compact("trees.splits"))["feature"]
    return (
        _with_model_metadata(model_files)
        .withColumn("n_trees", F.array_size("trees"))
        .withColumn(
            "features", F.sort_array(F.array_distinct(F.array_compact(features)))
        )
        .drop("bias", "trees")
    )


def _get_loadable_models(
    model_files: DataFrame, folders: Sequence[str] | None
) -> tuple[DataFrame, int]:
    """Return the loadable models in `folders` (all if None) and their total leaf count. Log invalid model files."""
    if folders is not None:
        model_files = model_files.filter(
            F.substring_index("file_path", "/", 1).isin(*folders)
        )
    metadata_df = _with_model_metadata(model_files)
    is_skipped = F.col("status").isin("bad_name", "unreadable")
    leaf_count = F.array_size(F.flatten(F.array_compact("trees.leaves")))
    first_skipped = F.min(F.when(is_skipped, F.col("file_path")))
    n_leaves, n_skipped, example_path = metadata_df.agg(
        F.zeroifnull(F.sum(leaf_count)), F.count_if(is_skipped), first_skipped
    ).first()
    if n_skipped:
        logger.warning("skipping %d model files, such as %s", n_skipped, example_path)
    return metadata_df.filter("status = 'loaded'"), n_leaves


def get_served_segments(
    model_files: DataFrame, folders: Sequence[str] | None = None
) -> dict[str, set[str]]:
    """Map each folder that contains a model to the segments it can score, optionally limited to `folders`."""
    models, _ = _get_loadable_models(model_files, folders)
    return {
        folder: set(names)
        for folder, names in models.groupBy("folder")
        .agg(F.collect_set("segment"))
        .collect()
    }


def _deserialize_model(row: Row) -> TreeModel:
    try:
        return TreeModel.from_document(row)
    except (TypeError, ValueError) as error:
        raise PipelineFault(
            SCORING_FAILED, f"the model at {row.file_path} is damaged: {error}"
        ) from error


def load_ensembles(
    model_files: DataFrame, folders: Sequence[str], capacity: Capacity
) -> dict[str, Ensemble]:
    """Load an ensemble for each of `folders`, ignoring all others. A folder without models yields an empty one."""
    models, n_leaves = _get_loadable_models(model_files, folders)
    if n_leaves > capacity.max_model_leaves:
        raise PipelineFault(
            SCORING_FAILED,
            f"{list(folders)} hold {n_leaves} leaves; raise max_model_leaves",
        )
    models_by_folder: dict[str, dict[ModelKey, TreeModel]] = {
        folder: {} for folder in folders
    }
    for row in models.collect():
        models_by_folder[row.folder][ModelKey(row.segment, row.feature_view)] = (
            _deserialize_model(row)
        )
    return {folder: Ensemble(members) for folder, members in models_by_folder.items()}


def load_ensemble(model_files: DataFrame, folder: str, capacity: Capacity) -> Ensemble:
    """Load the ensemble from one folder. Raise SYS-301 if it has no models."""
    ensemble = load_ensembles(model_files, [folder], capacity)[folder]
    if not ensemble.models:
        raise PipelineFault(MISSING_MODEL, f"folder {folder!r} holds no model")
    return ensemble


def save_ensemble(
    spark: SparkSession, ensemble: Ensemble, store: str, folder: str, capacity: Capacity
) -> None:
    """Save every model to a new folder in a file system store. Raise SYS-302 unless all round-trip unchanged."""
    documents = {key: model.to_document() for key, model in ensemble.models.items()}
    for key, document in documents.items():
        write_document(
            spark,
            document,
            f"{store}/{folder}/{key.name}/{MODEL_FILE_NAME}",
            indent=None,
        )
    reloaded = load_saved_ensemble(spark, store, folder, capacity)
    if {
        key: model.to_document() for key, model in reloaded.models.items()
    } != documents:
        raise PipelineFault(
            SCORING_FAILED,
            f"the models in {store}/{folder} differ from those that were saved",
        )


def load_saved_ensemble(
    spark: SparkSession, store: str, folder: str, capacity: Capacity
) -> Ensemble:
    """Load an ensemble written by `save_ensemble`. Raise SYS-301 if the folder is missing or has no models."""
    path = f"{store}/{folder}"
    if not exists(spark, path):
        raise PipelineFault(MISSING_MODEL, f"there is no model folder at {path}")
    model_files = read_folder(
        spark, path, spark.read.option("pathGlobFilter", MODEL_FILE_NAME)
    ).select(
        F.concat(F.lit(f"{folder}/"), "file_path").alias("file_path"),
        F.inline(F.array(F.from_json("content", MODEL_FIELDS))),
    )
    return load_ensemble(model_files, folder, capacity)
