"""Learned complements to the rule tables, trained and applied with Spark ML.

* A protection-level model learns levels from the tokens of listed permission names and
  predicts a level for permissions that manifests name but the level table lacks.
* A tracker-code model learns from rule-attributed classes which code looks like
  bundled third-party SDK code: how widely its package and file bytes are shared
  across apps, whether it sits outside the app's own namespace, and its package
  tokens. It then ranks packages the rules miss.

Features are built with DataFrame expressions; training and scoring are distributed by
Spark ML. Each model also reports its held-out quality. Feature tables are written once
with `checkpoint()` into the session's shared checkpoint folder, so the corpus scan and
joins behind them run once rather than again for label counts, fitting and scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droidsift.functions.paths import class_name
from droidsift.operators.filters import filter_smali
from droidsift.operators.rules import NOT_DETECTED
from droidsift.session import checkpoint_dir

# Hashed feature width of the tracker-code model, whose tokens come from every
# package path in the corpus.
FEATURES = 1 << 14
# Width for permission-name tokens and bigrams: a vocabulary of a few thousand
# tokens at most, so a narrower vector keeps each optimiser step cheap.
LEVEL_FEATURES = 1 << 12
SEED = 17


def name_tokens(col: str) -> Column:
    """Lower-case tokens of a dotted, underscored or camel-cased name."""
    spaced = F.regexp_replace(F.col(col), "([a-z0-9])([A-Z])", "$1_$2")
    return F.filter(F.split(F.lower(spaced), "[._$\\-]+"), lambda t: t != "")


# ------------------------------------------------------------ protection levels


def _level_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="protection_level", outputCol="label", handleInvalid="keep"),
            NGram(n=2, inputCol="tokens", outputCol="bigrams"),
            HashingTF(inputCol="tokens", outputCol="tf1", numFeatures=LEVEL_FEATURES),
            HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=LEVEL_FEATURES),
            VectorAssembler(inputCols=["tf1", "tf2"], outputCol="features"),
            LogisticRegression(family="multinomial", regParam=0.05, maxIter=100),
        ]
    )


def permission_level_fit(permission_levels: DataFrame):
    train = permission_levels.select("permission", "protection_level", name_tokens("permission").alias("tokens"))
    return _level_pipeline().fit(train)


def permission_level_accuracy(permission_levels: DataFrame, test_share: float = 0.25) -> float:
    """Accuracy on a held-out share of the listed permissions."""
    data = permission_levels.select("permission", "protection_level", name_tokens("permission").alias("tokens"))
    train, test = data.randomSplit([1 - test_share, test_share], seed=SEED)
    model = _level_pipeline().fit(train)
    scored = model.transform(test).where(F.col("label") < len(model.stages[0].labels))
    if scored.limit(1).count() == 0:
        return float("nan")
    return MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)


def declared_levels(permission_hits: DataFrame) -> DataFrame:
    """Levels that manifests declare for their own permissions (`android:protectionLevel`
    on a `<permission>` line), the most frequent one per permission."""
    declared = permission_hits.select(
        "permission", F.regexp_extract("line", 'android:protectionLevel="([^"]+)"', 1).alias("level")
    ).where((F.col("permission") != "") & (F.col("level") != ""))
    counted = declared.groupBy("permission", "level").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("permission").agg(
        F.max_by("level", F.struct("n", F.col("level"))).alias("protection_level")
    )


def _materialized(df: DataFrame) -> DataFrame:
    """`df` written once to the shared checkpoint folder, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def permission_level_model(permission_hits: DataFrame, permission_levels: DataFrame) -> DataFrame:
    """Per unlisted permission named in manifests: a level, its source and probability,
    and how many releases name it.

    A level that manifests declare for the permission is taken as is (`declared`).
    Otherwise a token model, trained on the listed and the declared levels, predicts
    one (`model`).
    """
    declared = _materialized(declared_levels(permission_hits))
    listed = permission_levels.select("permission", "protection_level")
    training = listed.unionByName(declared.join(listed.select("permission"), "permission", "left_anti"))
    model = permission_level_fit(training)
    labels = model.stages[0].labels
    unknown = _materialized(
        permission_hits.where((F.col("protection_level") == "unidentified") & (F.col("permission") != ""))
        .groupBy("permission")
        .agg(F.countDistinct("apk_sha256").alias("n_releases"))
        .join(declared.withColumnRenamed("protection_level", "declared_level"), "permission", "left")
        .withColumn("tokens", name_tokens("permission"))
        .withColumn("protection_level", F.lit(None).cast("string"))
    )
    scored = model.transform(unknown)
    named = IndexToString(inputCol="prediction", outputCol="model_level", labels=labels).transform(scored)
    has_declared = F.col("declared_level").isNotNull()
    return named.select(
        "permission",
        F.coalesce("declared_level", "model_level").alias("predicted_level"),
        F.when(has_declared, "declared").otherwise("model").alias("source"),
        F.when(has_declared, F.lit(1.0)).otherwise(F.array_max(vector_to_array("probability"))).alias("probability"),
        "n_releases",
    )


# -------------------------------------------------------------- tracker code


def class_features(app_files: DataFrame, class_hits: DataFrame) -> DataFrame:
    """One row per distinct smali file with its package, label and sharing features.

    The label is 1 when the rules attribute the class to a tracker. Sharing counts are
    two aggregations (per package and per file digest) joined back by key.
    """
    files = (
        filter_smali(app_files)
        .select("app_id", "apk_sha256", "relative_path", "file_sha256")
        .dropDuplicates(["apk_sha256", "relative_path"])
        .withColumn("class_name", class_name())
        .where(F.col("class_name").isNotNull())
        .withColumn("package", F.regexp_extract("class_name", r"^(.*)\.[^.]*$", 1))
    )
    attributed = (
        class_hits.where(F.col("tracker") != NOT_DETECTED)
        .select("apk_sha256", "relative_path")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    by_package = files.groupBy("package").agg(F.countDistinct("app_id").alias("package_apps"))
    by_bytes = files.groupBy("file_sha256").agg(F.countDistinct("app_id").alias("file_apps"))
    own = F.concat_ws(".", F.slice(F.split("app_id", r"\."), 1, 2))
    return (
        files.join(attributed, ["apk_sha256", "relative_path"], "left")
        .join(by_package, "package")
        .join(by_bytes, "file_sha256")
        .select(
            "app_id",
            "apk_sha256",
            "relative_path",
            "class_name",
            "package",
            F.coalesce("label", F.lit(0.0)).alias("label"),
            F.log1p("package_apps").alias("package_reach"),
            F.log1p("file_apps").alias("file_reach"),
            (~F.col("class_name").startswith(F.concat(own, F.lit(".")))).cast("double").alias("foreign"),
            F.slice(name_tokens("package"), 2, F.greatest(F.size(name_tokens("package")), F.lit(1))).alias("tokens"),
        )
    )


def _tracker_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES),
            VectorAssembler(inputCols=["tf", "package_reach", "file_reach", "foreign"], outputCol="features"),
            LogisticRegression(regParam=0.01, maxIter=100, weightCol="weight"),
        ]
    )


def _balanced(features: DataFrame) -> DataFrame:
    """Adds weights that give both labels equal total weight."""
    counts = {r.label: r.n for r in features.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values()) or 1
    w_pos = total / (2.0 * max(counts.get(1.0, 0), 1))
    w_neg = total / (2.0 * max(counts.get(0.0, 0), 1))
    return features.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(w_pos)).otherwise(F.lit(w_neg)))


def tracker_code_auc(features: DataFrame, test_share: float = 0.25) -> float:
    """Area under the ROC curve on apps held out by a hash of app_id."""
    bucket = F.abs(F.xxhash64("app_id")) % 100
    train = _balanced(features.where(bucket >= int(test_share * 100)))
    test = features.where(bucket < int(test_share * 100)).withColumn("weight", F.lit(1.0))
    model = _tracker_pipeline().fit(train)
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))


def tracker_code_model(app_files: DataFrame, class_hits: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Packages the rules do not attribute, scored by how tracker-like their code is.

    One row per package outside the rules, with its apps, files, mean predicted
    probability, and `flagged` when the mean reaches `threshold`. Labels are weighted
    so both classes count equally in training.
    """
    features = _materialized(class_features(app_files, class_hits))
    model = _tracker_pipeline().fit(_balanced(features))
    scored = model.transform(features.where(F.col("label") == 0.0).withColumn("weight", F.lit(1.0))).withColumn(
        "p", vector_to_array("probability")[1]
    )
    return (
        scored.groupBy("package")
        .agg(
            F.countDistinct("app_id").alias("n_apps"),
            F.count(F.lit(1)).alias("n_files"),
            F.avg("p").alias("probability"),
        )
        .withColumn("flagged", F.col("probability") >= threshold)
    )
