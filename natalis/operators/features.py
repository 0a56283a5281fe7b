"""Feature preparation for the risk model as a Spark ML pipeline.

Fitted on training rows, applied anywhere: NaN becomes null and the five counts
are capped at 10 (a ``SQLTransformer``, so it saves with the model); parental
ages are mean-imputed and the nine categoricals mode-imputed (``Imputer``); each
categorical is indexed by its position among the sorted training values
(``SortedCategoryIndexer``), one-hot encoded with no category dropped and an
unseen value setting no indicator; ``VectorAssembler`` builds the vector.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.functions import codes

SLOT_SUFFIX = "_slot"
INDEX_SUFFIX = "_idx"
ONEHOT_SUFFIX = "_oh"
MOTHER_AGE, FATHER_AGE = "mother_age", "father_age"


class _CategoryParams(HasInputCols, HasOutputCols):
    categories = Param(
        Params._dummy(), "categories", "sorted training values of each input column",
        typeConverter=TypeConverters.toListListFloat,
    )


class SortedCategoryIndexer(Estimator, _CategoryParams, DefaultParamsReadable, DefaultParamsWritable):
    """Index numeric categories by their position among the sorted distinct
    training values.

    Outputs, per input column, ``<out>`` with the 0-based slot (null when the
    value was not seen in training) and ``<out>_idx`` with the slot or, for an
    unseen value, the number of categories, which a ``dropLast`` one-hot
    encoder turns into an all-zero vector. The fitted category lists are
    bounded by the number of distinct training values per column.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "SortedCategoryModel":
        cols = self.getInputCols()
        row = dataset.agg(
            *[F.array_sort(F.collect_set(F.col(c).cast("double"))).alias(c) for c in cols]
        ).first()
        cats = [[float(v) for v in (row[c] or [])] for c in cols]
        model = SortedCategoryModel(inputCols=cols, outputCols=self.getOutputCols())
        model._set(categories=cats)
        return model


class SortedCategoryModel(Model, _CategoryParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cats = self.getOrDefault(self.categories)
        exprs = {}
        for c, out, values in zip(self.getInputCols(), self.getOutputCols(), cats):
            arr = F.array(*[F.lit(float(v)) for v in values]) if values else F.array().cast("array<double>")
            # The position is looked up, not compared and counted down, so that it is searched once.
            slots = F.array(F.lit(None).cast("int"), *[F.lit(i) for i in range(len(values))])
            slot = F.get(slots, F.array_position(arr, F.col(c).cast("double")).cast("int"))
            exprs[out] = slot
            # Nominal metadata with the category count lets the one-hot encoder
            # size its vectors without another pass over the data.
            index = F.coalesce(slot, F.lit(len(values))).cast("double")
            meta = {"ml_attr": {"type": "nominal", "num_vals": max(1, len(values))}}
            exprs[out + INDEX_SUFFIX] = index.alias(out + INDEX_SUFFIX, metadata=meta)
        return dataset.withColumns(exprs)


def _prepare_sql() -> str:
    cols = []
    for c in codes.SHEET_FEATURES:
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        if c in codes.COUNT_FEATURES:
            v = f"CASE WHEN ({v}) > {codes.COUNT_CAP} THEN {codes.COUNT_CAP} ELSE ({v}) END"
        cols.append(f"{v} AS {c}__prep")
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


def feature_pipeline() -> Pipeline:
    """Unfitted preparation: cap, impute, index, one-hot, assemble."""
    prep = SQLTransformer(statement=_prepare_sql())
    ages = Imputer(
        strategy="mean",
        inputCols=[f"{c}__prep" for c in codes.AGE_FEATURES],
        outputCols=[MOTHER_AGE, FATHER_AGE],
    )
    cats = Imputer(
        strategy="mode",
        inputCols=[f"{c}__prep" for c in codes.CATEGORICAL_FEATURES],
        outputCols=[f"{c}__imp" for c in codes.CATEGORICAL_FEATURES],
    )
    indexer = SortedCategoryIndexer(
        inputCols=[f"{c}__imp" for c in codes.CATEGORICAL_FEATURES],
        outputCols=[f"{c}{SLOT_SUFFIX}" for c in codes.CATEGORICAL_FEATURES],
    )
    onehot = OneHotEncoder(
        inputCols=[f"{c}{SLOT_SUFFIX}{INDEX_SUFFIX}" for c in codes.CATEGORICAL_FEATURES],
        outputCols=[f"{c}{ONEHOT_SUFFIX}" for c in codes.CATEGORICAL_FEATURES],
        dropLast=True,
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[MOTHER_AGE, FATHER_AGE] + [f"{c}{ONEHOT_SUFFIX}" for c in codes.CATEGORICAL_FEATURES],
        outputCol="features",
        handleInvalid="keep",
    )
    return Pipeline(stages=[prep, ages, cats, indexer, onehot, assembler])


def fitted_categories(model: PipelineModel) -> list[list[float]]:
    for stage in model.stages:
        if isinstance(stage, SortedCategoryModel):
            return stage.getOrDefault(stage.categories)
    raise ValueError("pipeline has no category indexer")


def slot_columns() -> list[str]:
    return [f"{c}{SLOT_SUFFIX}" for c in codes.CATEGORICAL_FEATURES]
