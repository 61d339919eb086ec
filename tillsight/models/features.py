"""Schema-driven feature selection for order line models, so that no fixed input schema is required."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from tillsight.functions.columns import column
from tillsight.operators.columns import (
    as_finite_doubles,
    require_columns,
    unpivot_as_text,
)
from tillsight.operators.dates import is_date_name, with_calendar
from tillsight.operators.outliers import Fences
from tillsight.operators.splitting import TRAIN, filter_split, train_test_split
from tillsight.runtime import materialize, create_small_table
from tillsight.schema import DATE_COLUMNS

# Identifiers of an order line, order, customer, product or address. These are not used as features.
ID_COLUMNS = (
    "row_id",
    "order_id",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "postal_code",
)

# To prevent target leakage, sales is excluded when predicting profit, and vice versa.
_LEAKAGE_COLUMNS = {"profit": "sales", "sales": "profit"}


@dataclass(frozen=True)
class LineFeatures:
    """A feature ``table`` with ``row_id``, the numeric and categorical features, and the target.

    Numeric columns are doubles, with NaN and infinite values replaced by null. After ``stored()``, ``sided`` holds
    the same table plus the ``dataset`` train/test split column, unless a feature already has that name.
    """

    table: DataFrame
    numeric: Sequence[str]
    categorical: Sequence[str]
    target: str
    sided: DataFrame | None = None

    def stored(self) -> "LineFeatures":
        """Materialize the features so that training passes do not repeat date parsing or the train/test split."""
        if "dataset" in map(str.lower, self.table.columns):
            return replace(self, table=materialize(self.table, "features"))
        split_df = materialize(train_test_split(self.table), "features")
        return replace(self, table=split_df.drop("dataset"), sided=split_df)

    def numbers(self) -> "LineFeatures":
        """Return a copy without the categorical features."""
        return replace(
            self, table=self.table.drop(*self.categorical), categorical=[], sided=None
        )

    def fit_fences(self, rank_error: float = 0.0) -> Fences:
        """Fit outlier fences for the numeric features and the target on all rows."""
        return Fences.fit(
            self.table, [*self.numeric, self.target], rank_error=rank_error
        )

    def split(self) -> DataFrame:
        """Return the rows with a non-null target, including the ``dataset`` split column."""
        split_df = train_test_split(self.table) if self.sided is None else self.sided
        return split_df.filter(column(self.target).isNotNull())

    def train(self) -> DataFrame:
        """Return the training rows, used to fit models and imputation values."""
        return filter_split(self.split(), TRAIN)


def select_features(
    df: DataFrame, target: str = "profit", exclude: Collection[str] = ()
) -> LineFeatures:
    """Derive the calendar columns and select the features eligible for predicting ``target``."""
    derived_df = with_calendar(with_row_id(require_columns(df, [target])))
    roles = infer_column_roles(derived_df, target, exclude)
    numeric = [name for name, role in roles.items() if role == "numeric"]
    categorical = [name for name, role in roles.items() if role == "categorical"]
    selected_df = derived_df.select(
        *map(column, ["row_id", *numeric, *categorical, target])
    )
    return LineFeatures(
        as_finite_doubles(selected_df, [*numeric, target]), numeric, categorical, target
    )


def with_row_id(df: DataFrame) -> DataFrame:
    """Add ``row_id`` as a hash of all columns if it is missing."""
    return (
        df
        if "row_id" in df.columns
        else df.withColumn("row_id", F.xxhash64(*map(column, df.columns)))
    )


def infer_column_roles(
    df: DataFrame, target: str = "profit", exclude: Collection[str] = ()
) -> dict[str, str]:
    """Classify each column as ``target``, ``dropped``, ``numeric``, ``categorical`` or ``unused``."""
    dropped_columns = {
        *ID_COLUMNS,
        *DATE_COLUMNS,
        _LEAKAGE_COLUMNS.get(target),
        *exclude,
    }

    def infer_role(field: StructField) -> str:
        if field.name == target:
            return "target"
        if field.name in dropped_columns:
            return "dropped"
        if is_date_name(field.name):
            return "unused"
        if isinstance(field.dataType, NumericType):
            return "numeric"
        return "categorical" if isinstance(field.dataType, StringType) else "unused"

    return {field.name: infer_role(field) for field in df.schema}


def describe_feature_roles(
    df: DataFrame, target: str = "profit", exclude: Collection[str] = ()
) -> DataFrame:
    """List the role of each source and derived column, with the cardinality (``categories``) of categorical ones."""
    roles = infer_column_roles(with_calendar(df), target, exclude)
    unpivoted_df = unpivot_as_text(
        df, [name for name, role in roles.items() if role == "categorical"]
    )
    cardinality_df = unpivoted_df.groupBy("column_name").agg(
        F.count_distinct("value").alias("categories")
    )
    return (
        create_small_table(
            df.sparkSession, roles.items(), "column_name string, role string"
        )
        .join(F.broadcast(cardinality_df), "column_name", "left")
        .withColumn(
            "categories",
            F.when(F.col("role") == "categorical", F.coalesce("categories", F.lit(0))),
        )
    )
