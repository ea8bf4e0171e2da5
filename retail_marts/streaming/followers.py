"""Current and peak follower counts per social account, from snapshots that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from retail_marts.functions.columns import not_null
from retail_marts.streaming.job import UpsertJob


class CurrentFollowers(UpsertJob):
    """Track current and peak followers per account. Late snapshots are aggregated but never replace a newer count."""

    source_table = "follower_counts"
    columns = "platform string, date date, followers long, peak_followers long, snapshots long"
    keys = ("platform",)
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(not_null("platform", "date", "followers"))
            .groupBy("platform")
            .agg(
                F.max("date").alias("date"),
                max_by("followers", struct("date", "seq")).alias("followers"),
                F.max("followers").alias("peak_followers"),
                count("*").alias("snapshots"),
            )
        )
