"""Third job: class-prediction experiments on the training table.

Each experiment selects classes and substances, splits packages 70/30 by a
hash of the package id (stable under any partitioning), fits a decision tree
on the substance code and scores both sides. The majority-class rule gives
the baseline every tree is compared with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from officina.ml import classifier
from officina.operators import profiling
from officina.plans import spec, training
from officina.workspace import materialize, run_dir
from officina.sources.files import write_parquet

FEATURE, LABEL = "codeSub", "idclass"


def split_of(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    return training.split_rows(spark, data_dir, question)


def fitted_split(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    """Split rows written once to the checkpoint folder; every fit and score
    pass reads them instead of recomputing the join job."""
    return materialize(split_of(spark, data_dir, question))


def _train_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split.where(F.col("is_train")), split.where(~F.col("is_train"))


# -- baselines in plain SQL terms ---------------------------------------------

def majority_rule(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    train, _ = _train_test(split_of(spark, data_dir, question))
    return profiling.majority_rule(train, FEATURE, LABEL)


def majority_accuracy(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    split = split_of(spark, data_dir, question)
    rule = profiling.majority_rule(split.where(F.col("is_train")), FEATURE, LABEL)
    scored = profiling.score_with_rule(split, rule, FEATURE, LABEL)
    side = F.when(F.col("is_train"), "train").otherwise("test")
    agg = scored.groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("rows"),
                                                  F.count_if("correct").alias("correct"))
    acc = F.col("correct") / F.col("rows")
    return agg.select("side", "rows", "correct", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error"))


def label_index(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    """Class -> label index by falling training frequency, ties by the class's
    decimal text. The window runs over one row per class."""
    train, _ = _train_test(split_of(spark, data_dir, question))
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("train_rows"))
    order = Window.orderBy(F.col("train_rows").desc(), F.col(LABEL).cast("string").asc())
    return counts.select(LABEL, "train_rows", (F.row_number().over(order) - 1).cast("int").alias("label_index"))


def one_hot_slots(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    """Slots raw substance codes take in a one-hot vector sized by the largest
    training code, the last slot dropped. The largest is taken over one row
    per code."""
    codes = split_of(spark, data_dir, question).groupBy(FEATURE).agg(F.max("is_train").alias("trained"))
    size = F.max(F.when(F.col("trained"), F.col(FEATURE))).over(Window.partitionBy())
    return codes.select(FEATURE, size.cast("int").alias("vector_size"),
                        F.when(F.col(FEATURE) < size, F.col(FEATURE)).cast("int").alias("slot"),
                        (F.col(FEATURE) <= size).alias("valid"))


# -- trees ----------------------------------------------------------------------

def _fit(train: DataFrame, max_depth: int = 5) -> classifier.FittedTree:
    return classifier.fit_classifier(train, FEATURE, LABEL, max_depth=max_depth)


def _score(fitted: classifier.FittedTree, rows: DataFrame) -> DataFrame:
    scored = classifier.predict(fitted, rows)
    return scored.withColumn("correct", F.coalesce(F.col(LABEL) == F.col("predicted_class"), F.lit(False)))


def tree_predictions(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    """Every test row scored by the tree fitted on the training rows."""
    train, test = _train_test(fitted_split(spark, data_dir, question))
    fitted = _fit(train)
    return _score(fitted, test).select("cip7", FEATURE, LABEL, "predicted_class", "correct")


def confusion_matrix(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    preds = tree_predictions(spark, data_dir, question)
    return preds.groupBy(F.col(LABEL).alias("actual_class"), F.col("predicted_class")).agg(
        F.count(F.lit(1)).alias("rows"))


def per_class_metrics(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    """Precision, recall and F1 per class, from one pass over the confusion
    counts."""
    conf = confusion_matrix(spark, data_dir, question)
    actual = conf.groupBy(F.col("actual_class").alias(LABEL)).agg(
        F.sum("rows").alias("support"), F.sum(F.when(F.col("actual_class") == F.col("predicted_class"),
                                                      F.col("rows")).otherwise(0)).alias("tp"))
    predicted = conf.groupBy(F.col("predicted_class").alias(LABEL)).agg(F.sum("rows").alias("predicted"))
    both = actual.join(predicted, LABEL, "full")
    support = F.coalesce(F.col("support"), F.lit(0)).cast("long")
    tp = F.coalesce(F.col("tp"), F.lit(0))
    precision = F.when(F.col("predicted") > 0, tp / F.col("predicted"))
    recall = F.when(support > 0, tp / support)
    f1 = F.when(precision.isNull() | recall.isNull(), F.lit(None)).when(
        (precision + recall) == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    return both.select(LABEL, support.alias("support"), precision.alias("precision"), recall.alias("recall"),
                       f1.alias("f1"))


def _experiment_metrics(split: DataFrame, max_depth: int = 5) -> tuple[int, int, float, float]:
    train, test = _train_test(split)
    fitted = _fit(train, max_depth)
    train_rows, train_acc = classifier.accuracy_value(_score(fitted, train), LABEL)
    test_rows, test_acc = classifier.accuracy_value(_score(fitted, test), LABEL)
    return train_rows, test_rows, train_acc, test_acc


def run_experiments(spark: SparkSession, rows: DataFrame, experiments: dict, max_depth: int = 5) -> DataFrame:
    """One row per experiment with training and test accuracy. The rows any
    experiment selects are persisted once, reused by every fit, then
    released."""
    all_classes = sorted({c for classes, _ in experiments.values() for c in classes})
    all_subs = sorted({s for _, subs in experiments.values() for s in subs})
    selected = rows.where(F.col(LABEL).isin(all_classes) & F.col(FEATURE).isin(all_subs)) \
        .select("cip7", FEATURE, LABEL).persist()
    try:
        results = []
        for question, _ in experiments.items():
            split = training.with_split(training.experiment_rows(selected, question))
            results.append((question, *_experiment_metrics(split, max_depth)))
    finally:
        selected.unpersist()
    schema = "question int, train_rows bigint, test_rows bigint, train_accuracy double, test_accuracy double"
    return spark.createDataFrame(results, schema)


def experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole third job: builds and saves the training table, reads it back,
    and runs the five report experiments on it."""
    path = training.build_training_table(spark, data_dir, run_dir(spark, "class-experiments"))
    return run_experiments(spark, spark.read.parquet(path), spec.EXPERIMENTS)


def depth_curve(spark: SparkSession, data_dir: str, question: int = 11, depths: range = range(1, 11)) -> DataFrame:
    split = fitted_split(spark, data_dir, question)
    results = []
    for depth in depths:
        _, _, train_acc, test_acc = _experiment_metrics(split, depth)
        results.append((depth, train_acc, test_acc))
    return spark.createDataFrame(results, "max_depth int, train_accuracy double, test_accuracy double")


def kfold(spark: SparkSession, data_dir: str, question: int = 9, folds: int = 5) -> DataFrame:
    """k-fold accuracy with folds from the package hash bucket, so all rows of
    a package share a fold."""
    rows = fitted_split(spark, data_dir, question).withColumn("fold", F.pmod("bucket", F.lit(folds)))
    results = []
    for k in range(folds):
        fitted = _fit(rows.where(F.col("fold") != k))
        n, acc = classifier.accuracy_value(_score(fitted, rows.where(F.col("fold") == k)), LABEL)
        results.append((k, n, acc))
    return spark.createDataFrame(results, "fold int, test_rows bigint, accuracy double")


def all_substances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree on every substance and class of the training table."""
    rows = materialize(training.with_split(training.training_rows(spark, data_dir).select("cip7", FEATURE, LABEL)))
    train, test = _train_test(rows)
    fitted = _fit(train)
    classes = train.select(LABEL).distinct().count()
    train_rows = train.count()
    test_rows, test_acc = classifier.accuracy_value(_score(fitted, test), LABEL)
    return spark.createDataFrame([(train_rows, test_rows, classes, test_acc)],
                                 "train_rows bigint, test_rows bigint, classes bigint, test_accuracy double")


def node_table(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    train, _ = _train_test(fitted_split(spark, data_dir, question))
    return spark.createDataFrame(classifier.tree_nodes(_fit(train)), classifier.TREE_NODE_SCHEMA)


def save_and_batch_score(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    """Fits the tree, saves it, reloads it, checks the reloaded model scores
    exactly like the original, and writes the scored packages as Parquet."""
    from pyspark.ml import PipelineModel

    base = run_dir(spark, "class-model")
    train, _ = _train_test(fitted_split(spark, data_dir, question))
    fitted = _fit(train)
    fitted.model.save(f"{base}/model")
    reloaded = classifier.from_pipeline(PipelineModel.load(f"{base}/model"), FEATURE, LABEL)
    _, substances = spec.EXPERIMENTS[question]
    packages = training.training_rows(spark, data_dir).where(F.col(FEATURE).isin(substances)) \
        .select("cip7", FEATURE).distinct()
    packages = materialize(packages)
    before = classifier.predict(fitted, packages).withColumnRenamed("predicted_class", "_before")
    after = classifier.predict(reloaded, before)
    mismatches = after.where(~F.col("_before").eqNullSafe(F.col("predicted_class")))
    if not mismatches.isEmpty():
        raise AssertionError("reloaded model scores differently from the fitted one")
    out = f"{base}/scored"
    write_parquet(after.select("cip7", FEATURE, "predicted_class"), out)
    return spark.read.parquet(out)


def vector_index(spark: SparkSession, data_dir: str, question: int = 9, max_categories: int = 4) -> DataFrame:
    """Which slots of the substance vector (raw code, then one slot per code)
    take at most ``max_categories`` values and so count as categorical."""
    from pyspark.ml.functions import vector_to_array

    train, _ = _train_test(fitted_split(spark, data_dir, question))
    codes = classifier.index_labels(train, FEATURE, "_code_idx")
    indexed = codes.transform(train)
    ohe = classifier.one_hot(indexed, "_code_idx", "_code_vec", drop_last=False)
    vectors = classifier.assemble_features(ohe.transform(indexed).withColumn("_raw", F.col(FEATURE).cast("double")),
                                           ["_raw", "_code_vec"], "vec")
    model = classifier.index_vector(vectors, "vec", max_categories=max_categories)
    maps = model.categoryMaps
    slots = [f"{FEATURE}={c}" for c in codes.labels]
    slots += [f"{FEATURE}=unseen"] * (model.numFeatures - 1 - len(slots))
    names = ["raw " + FEATURE] + slots
    values = vectors.select(F.posexplode(vector_to_array("vec")).alias("slot", "value"))
    distinct = {r["slot"]: r["n"] for r in values.groupBy("slot").agg(F.count_distinct("value").alias("n")).collect()}
    rows = [(i, names[i], distinct.get(i, 0), i in maps, len(maps[i]) if i in maps else None)
            for i in range(model.numFeatures)]
    return spark.createDataFrame(rows, "slot int, source string, distinct_values bigint, categorical boolean, "
                                       "categories int")


def libsvm_roundtrip(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    """Writes experiment rows as LIBSVM text (label = class, one feature
    holding the substance code as a number) and reads them back as label and
    sparse features; the class and code are recovered from what was read."""
    from pyspark.ml.functions import vector_to_array

    rows = training.experiment_subset(spark, data_dir, question)
    data = classifier.assemble_features(rows.withColumn("_code", F.col(FEATURE).cast("double")), ["_code"])
    data = data.select(F.col(LABEL).cast("double").alias("label"), "features")
    path = f"{run_dir(spark, 'libsvm')}/rows"
    data.write.format("libsvm").save(path)
    back = spark.read.format("libsvm").option("numFeatures", "1").load(path)
    arr = vector_to_array("features")
    return back.select("label", "features", F.col("label").cast("long").alias(LABEL),
                       arr[0].cast("int").alias(FEATURE))
