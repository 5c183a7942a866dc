"""Customer segmentation by recency, frequency and monetary value (RFM) of sales and hires."""

from pyspark.sql import DataFrame

from tallygrid.functions.numbers import revenue_sum
from tallygrid.functions.sql import literal
from tallygrid.operators.clustering import Clustering, fit_clustering
from tallygrid.operators.frames import aggregate, extend
from tallygrid.operators.joins import broadcast_if_small
from tallygrid.sources.scratch import checkpoint_with_aggregates
from tallygrid.sources.tables import Tables
from tallygrid.warehouse.slices import union_transactions

# Log-transform the features so that a few very large accounts do not dominate the clustering.
FEATURES = ("log1p(txn_count)", "log1p(revenue)", "log1p(recency_days)")


def customer_activity(clean_tables: Tables) -> DataFrame:
    """Compute transaction count, revenue and recency for each customer in the customer table.

    Only transactions with a non-null date and a positive total are included. Recency is the number
    of days from a customer's latest transaction to the latest across all of these customers.
    """
    txns = union_transactions(clean_tables["sales"], clean_tables["hire"])
    totals = aggregate(
        txns.filter("total_price > 0 AND txn_date IS NOT NULL"),
        ["customer_id"],
        txn_count="count(*)",
        revenue=revenue_sum("total_price"),
        last_day="unix_date(max(txn_date))",
    )
    customer_ids = broadcast_if_small(
        clean_tables["customer"].select("customer_id").distinct()
    )
    activity = totals.join(customer_ids, "customer_id", "left_semi")
    activity, (reference_day,) = checkpoint_with_aggregates(activity, "max(last_day)")
    return extend(activity, recency_days=f"{literal(reference_day)} - last_day").drop(
        "last_day"
    )


def fit_segments(activity: DataFrame, num_segments: int = 4) -> Clustering:
    """Fit the feature scaling and cluster centroids on the output of :func:`customer_activity`."""
    return fit_clustering(activity, FEATURES, num_segments)


def assign_segments(activity: DataFrame, model: Clustering) -> DataFrame:
    """Add each customer's nearest cluster as ``segment``, even if unseen during training."""
    return extend(activity, segment=model.nearest_centre())
