"""Record linkage for records retried under new ids, across retry chains of any length.

Records with matching row content are linked to the lowest id among them rather than pairwise.
The groups are the connected components of the resulting graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daybook.feed import Feed
from daybook.functions.amounts import is_finite
from daybook.operators.components import LINKS_PER_TASK, connected_components
from daybook.operators.joins import lookup_join
from daybook.session import materialize, temporary_tables


def link_retries(
    df: DataFrame,
    feed: Feed,
    owner: str,
    record_id: str,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return one row per linked record, with its ``group_id`` and ``group_size``.

    Two records of the same owner are linked if they have rows that match on every column except
    ``record_id``. ``group_id`` is the lowest id in the group. Rows with any null or a non-finite
    amount are ignored. ``links_per_task`` bounds memory per task and does not affect the result.
    """
    complete = df.dropna(subset=list(feed.columns)).filter(is_finite(col(feed.amount)))
    match_cols = [name for name in feed.columns if name != record_id]
    duplicate_groups = (
        complete.groupBy(F.hash(*match_cols), *match_cols)
        .agg(F.min(record_id).alias("hub"), F.max(record_id).alias("last"))
        .filter(col("hub") != col("last"))
        .select(*match_cols, "hub")
    )
    with temporary_tables(df.sparkSession) as checkpoint:
        links = lookup_join(complete, checkpoint(duplicate_groups), match_cols).select(
            col(owner).alias("scope"), "hub", col(record_id).alias("id")
        )
        components = connected_components(links, checkpoint, links_per_task)
        return materialize(components.toDF(owner, record_id, "group_id", "group_size"))
