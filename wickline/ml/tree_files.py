"""Convert trained trees to an MLlib model via its file format, to save, load and inspect them."""

import json
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel

from wickline.functions.literals import create_literal_df
from wickline.ml.boosting import Node, TrainingProblem
from wickline.schemas import FEATURES
from wickline.sources.folders import OwnedFolders, get_shared_folder

_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>,
    numCategories: int>>"""


def build_mllib_model(
    problem: TrainingProblem, trees: Sequence[Sequence[Node]]
) -> GBTClassificationModel:
    spark = problem.rows.lots.sparkSession
    boosting = problem.boosting
    model_id = uuid.uuid4().hex

    def build_metadata(class_name: str, param_map: dict, **extra_fields: int) -> str:
        header = {
            "timestamp": 0,
            "sparkVersion": version,
            "uid": f"GBTClassifier_{model_id[:12]}",
        }
        params = {"paramMap": param_map, "defaultParamMap": {}}
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                **header,
                **params,
                **extra_fields,
            }
        )

    param_map = {
        "lossType": "logistic",
        "impurity": "variance",
        "maxIter": boosting.trees,
        "maxDepth": boosting.max_depth,
        "stepSize": float(boosting.learning_rate),
        "subsamplingRate": float(boosting.row_share),
        "featureSubsetStrategy": str(float(boosting.feature_share)),
        "minInstancesPerNode": problem.leaf_rows,
        "seed": boosting.seed,
    }
    version = spark.version
    sizes = {"numFeatures": len(FEATURES), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", param_map, **sizes
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    weights = [
        (tree_id, tree_metadata, problem.weight(tree_id))
        for tree_id in range(len(trees))
    ]
    weights_df = create_literal_df(
        spark, weights, treeID="int", metadata="string", weights="double"
    )
    nodes = [
        {"treeID": tree_id, "nodeData": _node_data(problem, node_id, node)}
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    folder = f"{get_shared_folder(spark)}/trees-{model_id}"
    owned_folders = OwnedFolders()
    create_literal_df(spark, [(model_metadata,)], value="string").write.text(
        f"{folder}/metadata"
    )
    owned_folders.add(folder)
    try:
        weights_df.write.parquet(f"{folder}/treesMetadata")
        nodes_df = spark.createDataFrame(pa.Table.from_pylist(nodes), _NODE_SCHEMA)
        nodes_df.coalesce(1).write.parquet(f"{folder}/data")
        return GBTClassificationModel.load(folder)
    finally:
        owned_folders.remove_all_but(spark, set())


def _node_data(problem: TrainingProblem, node_id: int, node: Node) -> dict:
    feature, last_bin, left = node.split or (-1, -1, -1)
    threshold = [float(problem.rows.limits[feature][last_bin])] if node.split else []
    return {
        "id": node_id,
        "prediction": node.mean,
        "impurity": node.variance,
        "impurityStats": [node.rows, node.total, node.squares],
        "rawCount": int(node.rows),
        "gain": node.gain,
        "leftChild": left,
        "rightChild": left + 1 if node.split else -1,
        "split": {
            "featureIndex": feature,
            "leftCategoriesOrThreshold": threshold,
            "numCategories": -1,
        },
    }
