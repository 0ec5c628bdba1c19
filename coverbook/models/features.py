"""Features shared by multiple models."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, log, right

POLICY_SIZE_FEATURES = ("log_face_amount", "log_premium_rate")


def policy_size_features() -> dict[str, Column]:
    """Return the log face amount and log premium per unit of face amount, or null unless the amounts are positive.

    Within a product, the premium rate is the best available proxy for the insured's age and health.
    """
    log_face = log("face_amount")
    return dict(zip(POLICY_SIZE_FEATURES, (log_face, log("annual_premium") - log_face)))


def held_out(id_column: str) -> Column:
    """Flag the 20% holdout set: ids ending in 0 or 5. These rows are excluded from training and used for evaluation."""
    return right(id_column, lit(1)).isin("0", "5")
