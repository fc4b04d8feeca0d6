"""The modelling matrix: tenure and residence encodings, the 23-column feature matrix,
state codes, complete-row filtering, feature vectors and the regression target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidlake.functions.rounding import pct_half_up
from aidlake.operators.joins import sized_lookup
from aidlake.schema import FEATURE_MATRIX_NAMES, LABEL, MODEL_FEATURES, STATE

TENURES = ("Owner", "Renter")
# Residence types with their own indicator; any other value gives four zeros.
RESIDENCE_INDICATORS = [
    ("res_house", "House/Duplex"),
    ("res_apartment", "Apartment"),
    ("res_mobile", "Mobile Home"),
    ("res_townhouse", "Townhouse"),
]


def tenure_flag(col: str = "ownRent") -> Column:
    """1 for exactly 'Owner', 0 for exactly 'Renter', NULL otherwise."""
    return (F.when(F.col(col) == "Owner", F.lit(1))
             .when(F.col(col) == "Renter", F.lit(0))).cast("bigint")


def encode_tenure(df: DataFrame, col: str = "ownRent", out: str = "is_owner") -> DataFrame:
    return df.withColumn(out, tenure_flag(col))


def residence_indicators(col: str = "residenceType") -> list[Column]:
    return [F.when(F.col(col) == value, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(name)
            for name, value in RESIDENCE_INDICATORS]


def encode_residence_one_hot(df: DataFrame, col: str = "residenceType") -> DataFrame:
    return df.select("*", *residence_indicators(col))


def feature_matrix(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The id plus 23 modelling columns for clean owner and renter rows; nothing sampled."""
    rows = clean.where(F.col("ownRent").isin(*TENURES))
    encoded = rows.select("*", tenure_flag().alias("is_owner"), *residence_indicators())
    return encoded.select(*[F.col(LABEL).alias("target") if c == "target"
                            else F.col(STATE).alias("state") if c == "state" else F.col(c)
                            for c in FEATURE_MATRIX_NAMES], *keep)


def class_balance(matrix: DataFrame, target: str = "target") -> DataFrame:
    """Rows and share (1 dp) of each target value, by target."""
    counts = matrix.groupBy(target).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy(F.lit(1))
    return (counts.withColumn("_all", F.sum("n").over(everything))
                  .select(target, "n", pct_half_up("n", "_all", 1).alias("pct"))
                  .orderBy(target))


def state_codes(matrix: DataFrame, col: str = "state") -> DataFrame:
    """Each distinct state's 0-based position in ascending code-point order."""
    states = matrix.select(col).where(F.col(col).isNotNull()).distinct()
    ordered = Window.orderBy(F.col(col))
    return states.select(col, (F.row_number().over(ordered) - 1).cast("bigint").alias("state_encoded"))


def encode_states(matrix: DataFrame, codes: DataFrame, col: str = "state",
                  unseen_code: int | None = None) -> DataFrame:
    """Add ``state_encoded`` from a code table (sized broadcast). Unseen states get
    ``unseen_code`` (or NULL)."""
    lookup = sized_lookup(codes.select(F.col(col).alias("_code_state"), "state_encoded"))
    out = matrix.join(lookup, F.col(col) == F.col("_code_state"), "left").drop("_code_state")
    if unseen_code is not None:
        out = out.withColumn("state_encoded",
                             F.coalesce(F.col("state_encoded"), F.lit(unseen_code).cast("bigint")))
    return out


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL and no NaN in any column."""
    return df.na.drop("any")


def incomplete_count(df: DataFrame) -> DataFrame:
    """One row: input rows, rows with a NULL or NaN, and complete rows."""
    bad = F.lit(False)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cond = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            cond = cond | F.isnan(c)
        bad = bad | cond
    return df.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(bad).alias("rows_dropped")) \
             .withColumn("rows_out", F.col("rows_in") - F.col("rows_dropped"))


def assemble(df: DataFrame, features: Sequence[str] = MODEL_FEATURES,
             out: str = "features") -> DataFrame:
    """Add the feature columns as one array of doubles, in the given order."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in features]))


def regression_target(complete: DataFrame, loss: str = "rpfvl") -> DataFrame:
    """Rows with positive loss and the target ln(1 + loss)."""
    return complete.where(F.col(loss) > 0).withColumn(f"{loss}_log", F.log1p(F.col(loss)))


def class_weights(train: DataFrame, target: str = "target", copies: str | None = None) -> DataFrame:
    """Balanced weights: training rows / (classes x rows of the class). A row counts ``copies`` times, if given."""
    counts = train.groupBy(target).agg((F.sum(copies) if copies else F.count(F.lit(1))).alias("n_rows"))
    everything = Window.partitionBy(F.lit(1))
    return (counts.withColumns({"_all": F.sum("n_rows").over(everything),
                                "_k": F.count(F.lit(1)).over(everything)})
                  .select(target, "n_rows",
                          (F.col("_all") / (F.col("_k") * F.col("n_rows"))).alias("weight"))
                  .orderBy(target))
