"""Feature imputation and one-hot encoding, fitted on training data and applicable to any DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import column, record
from tillsight.functions.numbers import finite
from tillsight.operators.columns import unpivot_as_text
from tillsight.operators.joins import LookupTable
from tillsight.operators.quantiles import compute_quantiles
from tillsight.operators.ranking import with_row_number
from tillsight.operators.splitting import TEST, TRAIN
from tillsight.runtime import materialize_small, run_concurrently, create_small_table

# Models hold their vocabulary in memory. Higher cardinality suggests an ID column is being used as a feature.
MAX_CATEGORIES = 100_000

_NUMBER_PREFIX = "num__"
_INDICATOR_PREFIX = "cat__"


@dataclass(frozen=True)
class Fills:
    """Imputation values for missing feature values. Features with no training values are omitted."""

    medians: dict[str, float]
    modes: dict[str, str]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str] = (),
        categorical: Sequence[str] = (),
    ) -> "Fills":
        """Compute exact numeric medians and categorical modes. Ties for the mode go to the smallest value."""
        medians, modes = run_concurrently(
            train_df.sparkSession,
            [
                lambda: compute_quantiles(train_df, numeric, [0.5]),
                lambda: _compute_modes(train_df, categorical),
            ],
        )
        return cls({name: median for name, (median,) in medians.items()}, modes)

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing and non-finite values, leaving other values unchanged."""
        numeric_cols = {
            name: F.coalesce(finite(name), F.lit(median))
            for name, median in self.medians.items()
        }
        categorical_cols = {
            name: F.coalesce(column(name), F.lit(mode))
            for name, mode in self.modes.items()
        }
        return df.withColumns(numeric_cols | categorical_cols)


@dataclass(frozen=True)
class Encoder:
    """Encodes feature columns as a vector: numeric features, then one indicator per category seen in training."""

    fills: Fills
    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        max_categories: int = MAX_CATEGORIES,
    ) -> "Encoder":
        """Fit the imputation values and vocabulary.

        The vocabulary is held in memory, so exceeding ``max_categories`` raises ``ValueError``.
        """
        fills = Fills.fit(train_df, numeric, categorical)
        category_rows = _distinct_categories(train_df, list(fills.modes)).take(
            max_categories + 1
        )
        if len(category_rows) > max_categories:
            hint = (
                f"exclude identifiers from {list(categorical)} or raise max_categories"
            )
            raise ValueError(f"Over {max_categories} categories; {hint}")
        categories = {name: [] for name in fills.modes}
        for name, value in sorted(category_rows):
            categories[name].append(value)
        return cls(fills, categories)

    @property
    def inputs(self) -> list[str]:
        """The input column names."""
        return [*self.fills.medians, *self.categories]

    @property
    def feature_names(self) -> list[str]:
        """The name of each encoded feature: ``num__<column>`` or ``cat__<column>_<value>``."""
        numeric_names = [_NUMBER_PREFIX + name for name in self.fills.medians]
        pairs = (
            (name, value)
            for name, values in self.categories.items()
            for value in values
        )
        return numeric_names + [
            f"{_INDICATOR_PREFIX}{name}_{value}" for name, value in pairs
        ]

    @property
    def feature_inputs(self) -> list[int]:
        """The index in ``inputs`` of each encoded feature's source column."""
        widths = [1] * len(self.fills.medians) + [
            len(values) for values in self.categories.values()
        ]
        return [
            input_idx for input_idx, width in enumerate(widths) for _ in range(width)
        ]

    def assemble(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns and a ``features`` vector. Unseen categories are encoded as all zeros."""
        encoded_df, numeric_cols, index_cols = self._coded(df, keep)
        indicator_cols = [f"{index_col}_indicators" for index_col in index_cols]
        if index_cols:
            # The last index is reserved for unseen values, so dropping it encodes them as all zeros.
            one_hot = OneHotEncoder(
                inputCols=index_cols, outputCols=indicator_cols, dropLast=True
            )
            encoded_df = one_hot.fit(encoded_df).transform(encoded_df)
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *indicator_cols], outputCol="features"
        )
        return assembler.transform(encoded_df).select(*map(column, keep), "features")

    def compact(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Like ``assemble``, but ``features`` is an array with one element per input column.

        Each element is a numeric value, a category's feature index, or -1 for an unseen category.
        """
        encoded_df, numeric_cols, index_cols = self._coded(df, keep)
        widths = [len(values) for values in self.categories.values()]
        feature_indices = (
            F.expr(f"if({index_col} < {width}, {index_col} + {offset}, -1)")
            for index_col, width, offset in zip(
                index_cols, widths, accumulate(widths, initial=len(numeric_cols))
            )
        )
        return encoded_df.select(
            *map(column, keep),
            F.array(*numeric_cols, *feature_indices).alias("features"),
        )

    def means(self, df: DataFrame) -> list[float | None]:
        """Return the mean of each encoded feature, or all ``None`` if ``df`` is empty."""
        long_df = self.compact(df).select(
            F.posexplode("features").alias("input", "value")
        )
        is_numeric = F.col("input") < len(self.fills.medians)
        feature_idx = F.when(is_numeric, F.col("input")).otherwise(
            F.col("value").cast("int")
        )
        sums = dict(
            long_df.groupBy(feature_idx)
            .agg(F.sum(F.when(is_numeric, F.col("value")).otherwise(1)))
            .collect()
        )
        count = df.count()
        return [
            sums.get(index, 0) / count if count else None
            for index in range(len(self.feature_names))
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per encoded feature with its name, source column, category and imputation value."""
        numeric = [
            (name, None, str(median)) for name, median in self.fills.medians.items()
        ]
        categorical = [
            (name, value, self.fills.modes[name])
            for name, values in self.categories.items()
            for value in values
        ]
        rows = (
            (feature, *source)
            for feature, source in zip(self.feature_names, numeric + categorical)
        )
        return create_small_table(
            spark,
            rows,
            "feature string, column_name string, category string, fill_value string",
        )

    def _coded(
        self, df: DataFrame, keep: Sequence[str]
    ) -> tuple[DataFrame, list[str], list[str]]:
        """Impute and string-index ``df``, returning it with its numeric and category index column names.

        The last index of each categorical column is reserved for unseen values.
        """
        numeric_cols = {
            f"_number{index}": column(name)
            for index, name in enumerate(self.fills.medians)
        }
        # MLlib names vector slots after their categories and rejects empty names, hence the prefix.
        string_cols = {
            f"_text{index}": F.concat(F.lit("="), column(name))
            for index, name in enumerate(self.categories)
        }
        encoded_df = (
            self.fills.apply(df)
            .withColumns(numeric_cols | string_cols)
            .select(*map(column, keep), *numeric_cols, *string_cols)
        )
        index_cols = [f"{name}_code" for name in string_cols]
        for string_col, index_col, values in zip(
            string_cols, index_cols, self.categories.values()
        ):
            labels = ["=" + value for value in values]
            encoded_df = StringIndexerModel.from_labels(
                labels, string_col, index_col, handleInvalid="keep"
            ).transform(encoded_df)
        return encoded_df, list(numeric_cols), index_cols

    def to_document(self) -> dict:
        return {
            "medians": self.fills.medians,
            "modes": self.fills.modes,
            "categories": self.categories,
        }

    @classmethod
    def from_document(cls, document: dict) -> "Encoder":
        return cls(
            Fills(document["medians"], document["modes"]), document["categories"]
        )


def build_vocabulary(split_df: DataFrame, fills: Fills) -> DataFrame:
    """Return one row per one-hot indicator, with its index among the indicators and its train and test row counts."""
    names = list(fills.modes)
    counts_df = (
        unpivot_as_text(fills.apply(split_df), names, keep=["dataset"])
        .groupBy("column_name", "value")
        .agg(
            *(
                F.count_if(F.col("dataset") == split).alias(f"{split.lower()}_lines")
                for split in (TRAIN, TEST)
            )
        )
        .filter(F.col("train_lines") > 0)
    )
    column_order = F.array_position(
        F.lit(names).cast("array<string>"), F.col("column_name")
    )
    indexed_df = with_row_number(
        counts_df, [column_order, "value"], "position", first=0
    )
    return indexed_df.select(
        "column_name",
        "value",
        _indicator_name(),
        "position",
        "train_lines",
        "test_lines",
    )


def encode_long_format(
    df: DataFrame, train_df: DataFrame, fills: Fills, keep: Sequence[str]
) -> DataFrame:
    """Return the feature matrix in long format: ``keep``, ``feature`` and ``value`` for each non-zero entry.

    Unlike ``Encoder``, this supports any number of categories.
    """
    imputed_df = fills.apply(df)
    id_cols = [column(name) for name in keep]
    structs = (
        record({"feature": _NUMBER_PREFIX + name, "value": column(name)})
        for name in fills.medians
    )
    numeric_df = imputed_df.select(
        *id_cols,
        F.inline(F.array(*structs).cast("array<struct<feature string, value double>>")),
    )

    names = list(fills.modes)
    vocabulary = LookupTable(
        materialize_small(_distinct_categories(train_df, names), "categories"),
        ["column_name", "value"],
    )
    indicator_df = vocabulary.matching(unpivot_as_text(imputed_df, names, keep))
    return numeric_df.filter(F.col("value") != 0).unionByName(
        indicator_df.select(*id_cols, _indicator_name(), F.lit(1.0).alias("value"))
    )


def _indicator_name() -> Column:
    return F.concat(F.lit(_INDICATOR_PREFIX), "column_name", F.lit("_"), "value").alias(
        "feature"
    )


def _distinct_categories(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return unpivot_as_text(df, names).dropna().distinct()


def _compute_modes(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    if not names:
        return {}
    counts_df = (
        unpivot_as_text(df, names).dropna().groupBy("column_name", "value").count()
    )
    mode_expr = F.min_by("value", F.struct(-F.col("count"), "value"))
    modes = dict(counts_df.groupBy("column_name").agg(mode_expr).collect())
    return {name: modes[name] for name in names if name in modes}
