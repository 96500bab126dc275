"""Column names and schemas of the input tables.

A *unit* is one engine, a *cycle* is one flight of that engine, and a *reading* is a unit's measurements for one cycle
across 24 *channels*: three operating settings and 21 sensors.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

READING_KEY = ("unit_id", "cycle")
SETTINGS = tuple(f"op_setting_{number}" for number in range(1, 4))
SENSORS = tuple(f"s{number}" for number in range(1, 22))
CHANNELS = SETTINGS + SENSORS

# Sort order for deduplicating live messages: the last message for each reading key is kept.
MESSAGE_ORDER = ("received_at", "message_id")

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CHANNEL_TYPES = dict.fromkeys(CHANNELS, DOUBLE)

TABLE_SCHEMAS = {
    "telemetry": build_schema(unit_id=BIGINT, cycle=INT, **CHANNEL_TYPES),
    "telemetry_lines": build_schema(
        line_id=BIGINT, file_name=STRING, line_no=INT, line_text=STRING
    ),
    "live_readings": build_schema(
        message_id=BIGINT,
        unit_id=BIGINT,
        cycle=INT,
        recorded_at=TIMESTAMP,
        received_at=TIMESTAMP,
        **CHANNEL_TYPES,
    ),
    "scenarios": build_schema(
        scenario_id=BIGINT,
        cycle=INT,
        overrides=ArrayType(build_schema(feature=STRING, amount=DOUBLE)),
    ),
    "prediction_log": build_schema(
        row_id=BIGINT, model=STRING, failure=INT, probability=DOUBLE
    ),
    "tuning_trials": build_schema(
        trial_id=BIGINT,
        search_id=BIGINT,
        hidden_layers=STRING,
        learning_rate=DOUBLE,
        dropout_rate=DOUBLE,
        val_auc=DOUBLE,
        mean_test_score=DOUBLE,
    ),
    "model_features": build_schema(
        feature=STRING, ordinal=INT, center=DOUBLE, spread=DOUBLE
    ),
    "tree_nodes": build_schema(
        node_id=BIGINT,
        model=STRING,
        tree_id=BIGINT,
        node_depth=INT,
        is_leaf=BOOLEAN,
        ordinal=INT,
        threshold=DOUBLE,
        left_id=BIGINT,
        right_id=BIGINT,
        cover=DOUBLE,
        gain=DOUBLE,
        leaf_value=DOUBLE,
    ),
    "network_weights": build_schema(
        model=STRING,
        layer_no=INT,
        neuron_no=INT,
        bias=DOUBLE,
        weights=ArrayType(DOUBLE),
    ),
}


def mean_column(sensor: str) -> str:
    """Return the name of the sensor's rolling mean column."""
    return f"roll_mean_{sensor}"


def deviation_column(sensor: str) -> str:
    """Return the name of the sensor's rolling standard deviation column."""
    return f"roll_std_{sensor}"
