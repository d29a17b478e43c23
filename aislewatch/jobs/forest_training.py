"""Train, save and load the isolation forest health model."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.functions.draws import DEFAULT_SEED
from aislewatch.operators.forest import MODEL_SCHEMA, IsolationForest, train_forest
from aislewatch.operators.ground_truth import nominal_rows
from aislewatch.operators.nominal import NominalBehaviour, generate_nominal_samples
from aislewatch.sources.config_files import nominal_settings, read_config_files
from aislewatch.sources.tables import read_table
from aislewatch.sources.versioned import VersionedTable

N_TRAINING_SAMPLES = 5_000


def save_forest(spark: SparkSession, forest: IsolationForest, model_dir: str) -> None:
    """Save the forest as a new model version. Previous versions are retained for rollback."""
    VersionedTable(model_dir, MODEL_SCHEMA).replace(forest.to_table(spark).coalesce(1))


def load_forest(spark: SparkSession, model_dir: str) -> IsolationForest | None:
    """Load the latest saved forest, or return None if there is none."""
    return IsolationForest.from_table(
        VersionedTable(model_dir, MODEL_SCHEMA).read(spark)
    )


def generate_samples_from_config(
    spark: SparkSession, config_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate training samples from the nominal behaviour in the latest experiment config."""
    behaviour = NominalBehaviour(
        **nominal_settings(read_config_files(spark, config_dir))
    )
    sample_ids = spark.range(N_TRAINING_SAMPLES).toDF("sample_no")
    return generate_nominal_samples(sample_ids, behaviour, seed).drop("moving")


def train_from_config(
    spark: SparkSession, config_dir: str, model_dir: str, seed: int = DEFAULT_SEED
) -> IsolationForest:
    """Train a forest on synthetic samples and save it, for a fleet with no history yet."""
    forest = train_forest(
        generate_samples_from_config(spark, config_dir, seed), "sample_no", seed
    )
    save_forest(spark, forest, model_dir)
    return forest


def train_from_history(
    spark: SparkSession, history_dir: str, model_dir: str, seed: int = DEFAULT_SEED
) -> IsolationForest:
    """Train a forest on the fleet's fault-free historical telemetry and save it."""
    telemetry = read_table(spark, history_dir, "telemetry")
    faults = read_table(spark, history_dir, "injected_faults", missing_ok=True)
    forest = train_forest(nominal_rows(telemetry, faults), "msg_id", seed)
    save_forest(spark, forest, model_dir)
    return forest


def load_or_train_forest(
    spark: SparkSession, config_dir: str, model_dir: str
) -> IsolationForest:
    return load_forest(spark, model_dir) or train_from_config(
        spark, config_dir, model_dir
    )
