"""Reports on corrected fields and correction sizes. Each report takes the output of ``history.corrections``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.money import from_cents, to_millions, to_cents
from snapledger.operators.quantiles import compute_exact_medians
from snapledger.sources.scratch import checkpoint_frame

# With this many items per level, a KLL sketch has a rank error of about 0.04%.
_SKETCH_SIZE = 8192


def count_corrected_fields(corrections_df: DataFrame) -> DataFrame:
    """Count the corrections that change each field, and those that change the amount from or to null."""
    amount_changed = _is_changed("amount")
    description_changed = _is_changed("description")
    return corrections_df.agg(
        F.count("*").alias("corrections"),
        F.count_if(amount_changed).alias("amount_changed"),
        F.count_if(description_changed).alias("description_changed"),
        F.count_if(_is_changed("commercial_name")).alias("entity_changed"),
        F.count_if(amount_changed & description_changed).alias(
            "amount_and_description"
        ),
        F.count_if(amount_changed & F.isnull("old_amount")).alias("amount_filled"),
        F.count_if(amount_changed & F.isnull("amount")).alias("amount_emptied"),
    )


def compute_correction_sizes(corrections_df: DataFrame) -> DataFrame:
    """Compute exact medians and increase, decrease and sign change counts for changes between non-null amounts."""
    new, old = F.col("amount"), F.col("old_amount")
    sizes_df = checkpoint_frame(
        corrections_df.filter(new != old).select(
            new,
            old,
            _abs_cents(new - old).alias("change"),
            _abs_cents(old).alias("size"),
        )
    )
    medians = {
        name: F.lit(None if cents is None else cents / 100).cast("decimal(22,3)")
        for name, cents in compute_exact_medians(sizes_df, ["change", "size"]).items()
    }
    return sizes_df.agg(
        F.count("*").alias("corrections"),
        medians["change"].alias("median_change"),
        to_millions(medians["change"], 1).alias("median_change_m"),
        to_millions(medians["size"], 1).alias("median_amount_m"),
        F.count_if(new > old).alias("rises"),
        F.count_if(new < old).alias("falls"),
        F.count_if(F.signum(new) != F.signum(old)).alias("sign_changes"),
    )


def estimate_correction_sizes(
    corrections_df: DataFrame, group_col: str = "product"
) -> DataFrame:
    """Estimate the median and 90th percentile of absolute amount changes per load and group in a single pass.

    The sketch stores integer cents, so each estimate is a value that occurs in the data.
    """
    new, old = F.col("amount"), F.col("old_amount")
    sketch = F.kll_sketch_agg_bigint(_abs_cents(new - old), _SKETCH_SIZE)

    def quantile(probability: float) -> Column:
        return from_cents(F.kll_sketch_get_quantile_bigint(sketch, F.lit(probability)))

    return (
        corrections_df.filter(new != old)
        .groupBy(F.col("valid_from").alias("load_date"), group_col)
        .agg(
            F.count("*").alias("corrections"),
            quantile(0.5).alias("median_change"),
            quantile(0.9).alias("p90_change"),
        )
    )


def _is_changed(col_name: str) -> Column:
    return ~F.col(col_name).eqNullSafe(F.col(f"old_{col_name}"))


def _abs_cents(amount: Column) -> Column:
    return to_cents(F.abs(amount))
