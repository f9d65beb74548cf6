"""Decision-tree classification of a label from one categorical feature.

Fitting is distributed by MLlib (per-level split statistics are aggregated on
the executors); only the fitted model, label lists and metrics reach the
driver. Scoring is a plain projection, so predictions never leave Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = "features"
LABEL_INDEX = "label"
PREDICTION = "prediction"


@dataclass
class FittedTree:
    """The fitted pipeline plus what is needed to read it back."""

    model: PipelineModel
    feature: str
    label: str
    feature_labels: list[str]
    class_labels: list[str]
    encode: str

    @property
    def tree(self):
        return self.model.stages[-2]


def index_labels(train: DataFrame, col: str, output: str = LABEL_INDEX, handle_invalid: str = "keep"):
    """String indexer fitted on training rows: the most frequent value gets
    0, ties in string order ("10" before "9")."""
    return StringIndexer(inputCol=col, outputCol=output, handleInvalid=handle_invalid,
                         stringOrderType="frequencyDesc").fit(train)


def one_hot(train: DataFrame, col: str, output: str = "one_hot", drop_last: bool = True):
    """One-hot encoder over the raw integer values of ``col`` used as slots."""
    return OneHotEncoder(inputCols=[col], outputCols=[output], dropLast=drop_last,
                         handleInvalid="error").fit(train)


def assemble_features(df: DataFrame, cols: list[str], output: str = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid="keep").transform(df)


def index_vector(df: DataFrame, col: str, output: str = "indexed", max_categories: int = 4):
    """Marks vector slots taking at most ``max_categories`` values as
    categorical."""
    return VectorIndexer(inputCol=col, outputCol=output, maxCategories=max_categories).fit(df)


def fit_classifier(train: DataFrame, feature: str, label: str, max_depth: int = 5, encode: str = "category",
                   seed: int = 42) -> FittedTree:
    """Fits code indexer, encoder, assembler, label indexer and tree as one
    pipeline model. ``encode``: ``category`` (one categorical slot, so a
    split may group any codes), ``onehot`` (one binary slot per code) or
    ``raw`` (the code as a number)."""
    stages = []
    feature_labels: list[str] = []
    if encode in ("category", "onehot"):
        code_idx = StringIndexer(inputCol=feature, outputCol="_code_idx", handleInvalid="keep",
                                 stringOrderType="alphabetAsc").fit(train)
        feature_labels = list(code_idx.labels)
        stages.append(code_idx)
        if encode == "onehot":
            ohe = OneHotEncoder(inputCols=["_code_idx"], outputCols=["_code_vec"], dropLast=False,
                                handleInvalid="keep")
            stages.append(ohe.fit(code_idx.transform(train)))
            inputs = ["_code_vec"]
        else:
            inputs = ["_code_idx"]
    elif encode == "raw":
        inputs = [feature]
    else:
        raise ValueError(f"unknown encoding: {encode}")
    stages.append(VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="keep"))
    label_idx = index_labels(train, label)
    prepared = label_idx.transform(PipelineModel(stages).transform(train))
    bins = max(32, len(feature_labels) + 1)
    tree = DecisionTreeClassifier(featuresCol=FEATURES, labelCol=LABEL_INDEX, maxDepth=max_depth, maxBins=bins,
                                  seed=seed).fit(prepared)
    # The class mapping travels inside the model, so a saved model scores
    # rows that carry no label column.
    to_class = IndexToString(inputCol=PREDICTION, outputCol="_pred_text", labels=list(label_idx.labels))
    return FittedTree(PipelineModel(stages + [tree, to_class]), feature, label, feature_labels,
                      list(label_idx.labels), encode)


def from_pipeline(model: PipelineModel, feature: str, label: str, encode: str = "category") -> FittedTree:
    """Rebuilds the wrapper around a pipeline model loaded from storage."""
    feature_labels = list(model.stages[0].labels) if encode in ("category", "onehot") else []
    return FittedTree(model, feature, label, feature_labels, list(model.stages[-1].getLabels()), encode)


def predict(fitted: FittedTree, df: DataFrame, output: str = "predicted_class") -> DataFrame:
    """Adds ``output``: the predicted class as a long, mapped back from the
    label index. Rows with classes or codes unseen in training are scored,
    never dropped."""
    scored = fitted.model.transform(df).withColumn(output, F.col("_pred_text").cast("long"))
    return scored.drop("_pred_text", "_code_idx", "_code_vec", FEATURES, PREDICTION, "rawPrediction", "probability")


def accuracy(predictions: DataFrame, label: str, predicted: str = "predicted_class") -> DataFrame:
    """One row: rows, correct, accuracy and error."""
    correct = F.coalesce(F.col(label) == F.col(predicted), F.lit(False))
    agg = predictions.agg(F.count(F.lit(1)).alias("rows"), F.count_if(correct).alias("correct"))
    acc = F.col("correct") / F.col("rows")
    return agg.select("rows", "correct", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error"))


def accuracy_value(predictions: DataFrame, label: str, predicted: str = "predicted_class") -> tuple[int, float]:
    row = accuracy(predictions, label, predicted).first()
    return int(row["rows"]), (float(row["accuracy"]) if row["rows"] else None)


def tree_nodes(fitted: FittedTree) -> list[tuple]:
    """The fitted tree as rows (node_id, parent_id, depth, side, is_leaf,
    split_feature, left_codes, threshold, predicted_class, rows, impurity,
    gain), walked from the model's node objects (at most 2^(depth+1) nodes)."""
    out: list[tuple] = []
    root = fitted.tree._call_java("rootNode")

    def label_of(index: float) -> int | None:
        i = int(index)
        return int(fitted.class_labels[i]) if i < len(fitted.class_labels) else None

    def walk(node, node_id: int, parent: int | None, depth: int, side: str | None) -> int:
        internal = node.getClass().getSimpleName() == "InternalNode"
        stats = node.impurityStats()
        rows = int(stats.count()) if stats is not None else None
        split_feature = left_codes = threshold = gain = None
        if internal:
            split = node.split()
            gain = float(node.gain())
            split_feature = fitted.feature
            if split.getClass().getSimpleName() == "CategoricalSplit":
                cats = sorted(int(c) for c in split.leftCategories())
                labels = fitted.feature_labels
                if fitted.encode == "onehot":
                    slot = int(split.featureIndex())
                    code = labels[slot] if slot < len(labels) else "unseen"
                    left_codes = f"not {code}" if 0 in cats else code
                else:
                    left_codes = ",".join(labels[c] if c < len(labels) else "unseen" for c in cats)
            else:
                threshold = float(split.threshold())
        out.append((node_id, parent, depth, side, not internal, split_feature, left_codes, threshold,
                    label_of(node.prediction()), rows, float(stats.calculate()) if stats is not None else float(node.impurity()), gain))
        next_id = node_id + 1
        if internal:
            next_id = walk(node.leftChild(), next_id, node_id, depth + 1, "left")
            next_id = walk(node.rightChild(), next_id, node_id, depth + 1, "right")
        return next_id

    walk(root, 0, None, 0, None)
    return out


TREE_NODE_SCHEMA = ("node_id int, parent_id int, depth int, side string, is_leaf boolean, split_feature string, "
                    "left_codes string, threshold double, predicted_class bigint, rows bigint, impurity double, "
                    "gain double")
