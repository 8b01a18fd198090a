"""One agreed name for all spellings of a channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmart.operators.groups import attach_group_values

WHITE_SPACE = r"(?U)\s+"


def channel_names(channels: DataFrame) -> DataFrame:
    """Each stored ``channel`` value with the ``agreed_name`` of its channel and its own number of ``sessions``.

    Values are spellings of one channel if only case, outer white space and
    the kind or length of inner white space tell them apart.  They agree on
    the spelling with the most sessions; among equals, on the first by code
    point.  Null channels have no row.
    """
    sessions = (channels.where(F.col("channel").isNotNull()).groupBy("channel")
                .agg(F.countDistinct("sessionid").alias("sessions")))
    plain = F.trim(F.regexp_replace(F.lower("channel"), WHITE_SPACE, " "))
    named = attach_group_values(sessions.withColumn("plain", plain), ["plain"], {
        "agreed_name": F.min_by("channel", F.struct(-F.col("sessions"), "channel"))})
    return named.select("channel", "agreed_name", "sessions")
