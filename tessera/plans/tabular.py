"""The tabular classification job and its parts, over the measurement table
``flower_measurements`` (``specimen_id``, four measurements, ``species``).

The whole job reads the warehouse table, renames its columns by position,
keeps rows with every measurement and a class, fits class indices on them,
splits them 80/20 by a seeded hash of the specimen id, fits centring, a
three-component projection and a ten-tree forest on the training part, saves
the fitted pipeline and reports the held-out error.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sampling as SP
from tessera.operators import tabular as TB
from tessera.operators.ordered import global_positions
from tessera.session import new_work_dir

log = logging.getLogger(__name__)

TABLE = "flower_measurements"
SEED = 7
POSITIONAL_NAMES = ["id", "sl", "sw", "pl", "pw", "labclass"]
SHORT_FEATURES = ["sl", "sw", "pl", "pw"]


def read_table(spark: SparkSession, tables_dir: str, name: str = TABLE, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """A named warehouse table with its own schema; the format (``parquet``,
    ``bigquery``, ``jdbc``, ...) and its options are parameters.  Parquet
    tables are ``<tables_dir>/<name>.parquet``; JDBC sources take the name as
    ``dbtable``, other connectors as ``table``."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "parquet":
        return reader.load(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return reader.option("dbtable" if fmt == "jdbc" else "table", name).load()


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurement table with its columns renamed by position."""
    return TB.rename_columns(read_table(spark, tables_dir), POSITIONAL_NAMES)


def with_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurement table plus ``label``, a copy of ``species``."""
    return TB.with_label(read_table(spark, tables_dir), "species")


def feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature columns in table order: ``position, column_name``."""
    cols = TB.feature_columns(read_table(spark, tables_dir), "species", "specimen_id")
    return spark.createDataFrame(list(enumerate(cols)), "position int, column_name string")


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class name, row count and index over all rows with a class."""
    return TB.label_index(read_table(spark, tables_dir), "species").select("species", "n", "idx")


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index -> class name, for the index of :func:`index_labels`."""
    index = TB.label_index(read_table(spark, tables_dir), "species")
    names = [row["species"] for row in index.orderBy("idx").collect()]  # one per class
    return index.select("idx", TB.decode(F.col("idx"), names).alias("species"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four measurements of each complete row as one vector."""
    raw = read_table(spark, tables_dir)
    log.warning("rows left out for a null measurement: %d", TB.count_incomplete(raw, TB.MEASUREMENTS))
    return TB.assemble(raw, TB.MEASUREMENTS).select("specimen_id", vector_to_array("features").alias("features"))


def _centered(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = TB.assemble(read_table(spark, tables_dir), TB.MEASUREMENTS)
    return TB.centering_model(vectors).transform(vectors)


def center_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows' vectors minus the per-feature mean."""
    return _centered(spark, tables_dir).select("specimen_id", vector_to_array("centered").alias("centered"))


def pca_project(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Centred vectors projected on their top ``k`` principal components."""
    centered = _centered(spark, tables_dir)
    return TB.pca_model(centered, k).transform(centered).select(
        "specimen_id", vector_to_array("pca").alias("pca"))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Each distinct specimen id with its part, ``train`` or ``test``."""
    ids = read_table(spark, tables_dir).select("specimen_id").distinct()
    return SP.train_test_split(ids, "specimen_id", seed)


class FittedJob:
    """The fitted tabular job: usable rows with their part, the class index,
    the fitted pipeline and where it was saved."""

    def __init__(self, spark: SparkSession, tables_dir: str, seed: int = SEED, model_dir: str | None = None):
        raw = read_table(spark, tables_dir)
        renamed = TB.rename_columns(raw, POSITIONAL_NAMES)
        usable = TB.complete_rows(renamed, [*SHORT_FEATURES, "labclass"])
        self.rows = SP.train_test_split(usable, "id", seed).persist(StorageLevel.MEMORY_AND_DISK)
        self.indexer = TB.fit_label_indexer(self.rows, "labclass")
        train = self.rows.where(F.col("part") == "train")
        self.n_train = train.count()
        self.model = TB.fit_pipeline(train, SHORT_FEATURES, seed, self.indexer)
        self.model_dir = model_dir or new_work_dir(spark, "tabular-model")
        self.model.write().save(self.model_dir)
        self.labels = list(self.indexer.labels)

    def test_rows(self) -> DataFrame:
        return self.rows.where(F.col("part") == "test")

    def predictions(self, model: PipelineModel | None = None) -> DataFrame:
        out = TB.scored(model or self.model, self.test_rows(), "id")
        return out.withColumnRenamed("id", "specimen_id")

    def close(self) -> None:
        """Release the cached rows."""
        self.rows.unpersist()


def _small(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A result of a few rows (one per class at most), computed now so the
    job's cache can be released."""
    return spark.createDataFrame(df.collect(), df.schema)


def _correct() -> F.Column:
    return (F.col("prediction") == F.col("label")).cast("double")


def flower_forest_error(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The whole job: held-out accuracy and error of the saved pipeline."""
    job = FittedJob(spark, tables_dir, seed)
    log.info("tabular pipeline saved to %s", job.model_dir)
    preds = job.predictions(PipelineModel.load(job.model_dir))
    out = _small(spark, preds.agg(F.lit(job.n_train).cast("bigint").alias("n_train"),
                                  F.count(F.lit(1)).alias("n_test"), F.avg(_correct()).alias("accuracy"))
                 .withColumn("error", 1 - F.col("accuracy")))
    job.close()
    return out


def forest_component_choice(spark: SparkSession, tables_dir: str, seed: int = SEED, folds: int = 5) -> DataFrame:
    """Cross-validated accuracy of the forest with one to four principal components.

    Folds go by a hash of the specimen id, so copies share one; every number of
    components uses the same folds."""
    renamed = TB.rename_columns(read_table(spark, tables_dir), POSITIONAL_NAMES)
    usable = TB.complete_rows(renamed, [*SHORT_FEATURES, "labclass"])
    fold = F.floor(SP.hash_fraction(F.lit(f"fold {seed}"), F.col("id")) * folds).cast("int")
    rows = TB.fit_label_indexer(usable, "labclass").transform(usable).select(
        fold.alias("fold"), "class_index", *SHORT_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    found = TB.compare_component_counts(rows, "fold", "class_index", SHORT_FEATURES, seed)
    rows.unpersist()
    best = max(found, key=lambda row: (row[2], -row[0]))[0]
    return spark.createDataFrame([(k, n, right / n if n else None, k == best) for k, n, right in found],
                                 "k int, n_scored long, accuracy double, is_best boolean")


def measurement_importance(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """How much held-out accuracy the forest loses when one measurement's values are
    mixed up among the held-out rows, to know which measurements are worth taking.

    Both figures are null when there are no held-out rows."""
    job = FittedJob(spark, tables_dir, seed)
    found = TB.shuffled_accuracies(job.model, global_positions(job.test_rows(), "part", ["id"]), "position", SHORT_FEATURES, seed)
    job.close()
    whole = found.get(None)
    lost = [None if whole is None else whole - found[c] for c in SHORT_FEATURES]
    order = sorted(range(len(lost)), key=lambda i: (-(lost[i] or 0.0), i))
    return spark.createDataFrame(
        [(TB.MEASUREMENTS[i], found.get(SHORT_FEATURES[i]), lost[i], order.index(i) + 1) for i in range(len(lost))],
        "measurement string, accuracy_shuffled double, importance double, rank int")


def forest_per_class_accuracy(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Held-out recall per class index."""
    job = FittedJob(spark, tables_dir, seed)
    names = F.array(*[F.lit(x) for x in job.labels])
    out = _small(spark, job.predictions().groupBy(F.col("label").alias("idx")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(_correct()).alias("accuracy")).select(
        "idx", F.get(names, F.col("idx")).alias("species"), "n", "accuracy"))
    job.close()
    return out


def train_forest(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Forest size, deepest tree and held-out accuracy."""
    job = FittedJob(spark, tables_dir, seed)
    forest = TB.forest_of(job.model)
    depth = max(t.depth for t in forest.trees)
    out = _small(spark, job.predictions().agg(F.lit(forest.getNumTrees).cast("int").alias("n_trees"),
                                              F.lit(depth).cast("int").alias("max_depth"),
                                              F.avg(_correct()).alias("test_accuracy")))
    job.close()
    return out


def predict(spark: SparkSession, tables_dir: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Held-out rows scored by the fitted pipeline, written to
    ``<out>/predictions`` and read back."""
    job = FittedJob(spark, tables_dir, seed)
    out = f"{out_dir or new_work_dir(spark, 'tabular-predictions')}/predictions"
    job.predictions().select("specimen_id", "label", "probability", "prediction", "predicted_label").write.mode(
        "errorifexists").parquet(out)
    job.close()
    return spark.read.parquet(out)


def fit_tabular_model(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Fit the chain, save it, reload it and check the reloaded model scores
    every usable row as before; returns one row per stage and its role."""
    job = FittedJob(spark, tables_dir, seed)
    reloaded = PipelineModel.load(job.model_dir)
    scores = F.struct(vector_to_array("probability").alias("probability"), "prediction", "predicted_label")
    before = job.model.transform(job.rows).select(*job.rows.columns, scores.alias("before"))
    mismatched = reloaded.transform(before).where(~F.col("before").eqNullSafe(scores)).count()
    job.close()
    if mismatched:
        raise RuntimeError(f"reloaded tabular model scores {mismatched} rows differently")
    roles = [(i, role) for i, role in enumerate(TB.ROLES[: len(reloaded.stages)])]
    return spark.createDataFrame(roles, "stage int, role string")


# DuckDB statements stating the same results over ``flower_measurements``.
RENAME_COLUMNS_SQL = """
SELECT specimen_id AS id, sepal_length AS sl, sepal_width AS sw, petal_length AS pl, petal_width AS pw,
       species AS labclass FROM flower_measurements"""

WITH_LABEL_SQL = "SELECT *, species AS label FROM flower_measurements"

READ_TABLE_SQL = "SELECT * FROM flower_measurements"

FEATURE_COLUMNS_SQL = """
SELECT * FROM (VALUES (0, 'sepal_length'), (1, 'sepal_width'), (2, 'petal_length'), (3, 'petal_width'))
  t(position, column_name)"""

INDEX_LABELS_SQL = """
SELECT species, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, species) - 1)::INTEGER AS idx
FROM flower_measurements WHERE species IS NOT NULL GROUP BY species"""

DECODE_LABELS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, species) - 1)::INTEGER AS idx, species
FROM flower_measurements WHERE species IS NOT NULL GROUP BY species"""

_COMPLETE = """(SELECT * FROM flower_measurements WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
   AND petal_length IS NOT NULL AND petal_width IS NOT NULL)"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT specimen_id, [sepal_length, sepal_width, petal_length, petal_width] AS features FROM {_COMPLETE}"""

CENTER_FEATURES_SQL = f"""
SELECT specimen_id, [sepal_length - avg(sepal_length) OVER (), sepal_width - avg(sepal_width) OVER (),
                     petal_length - avg(petal_length) OVER (), petal_width - avg(petal_width) OVER ()] AS centered
FROM {_COMPLETE}"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT specimen_id,
       CASE WHEN ('0x' || substr(md5('{SEED}:' || specimen_id), 1, 8))::UBIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS part
FROM (SELECT DISTINCT specimen_id FROM flower_measurements)"""
